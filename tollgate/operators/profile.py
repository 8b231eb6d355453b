"""Per-batch profiles and diagnostics that tell senders what to fix.

Everything is an aggregation keyed by batch (and column or value), reduced
map-side before the shuffle. Top-k lists use ``row_number() <= k``, which
Spark plans as a partial group limit before the exchange, so a batch with
many offending values sends only k candidates per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.functions.text import folded, fold_text
from tollgate.functions.typing import to_double, to_timestamp_lenient
from tollgate.rules import IN_SET, UNIQUE, Suite
from tollgate.schema import SALE_COLUMNS


def _unpivot(feed: DataFrame, by: str = "batch_id") -> DataFrame:
    """One row per delivered row and sale column: the untyped text, plus the
    typed value as a double (amount) or timestamp (date)."""
    structs = []
    for c in SALE_COLUMNS:
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("text"),
                (to_double(c) if c == "amount" else F.lit(None).cast("double")).alias("num"),
                (to_timestamp_lenient(c) if c == "transaction_date" else F.lit(None).cast("timestamp")).alias("ts"),
            )
        )
    return feed.select(by, F.inline(F.array(*structs)))


def column_profile(feed: DataFrame, by: str = "batch_id") -> DataFrame:
    """Per batch and sale column: nulls before and after typing, exact
    distinct values, text lengths and typed extremes as text.

    Each column's texts are counted on their own, so that a task holds the
    distinct texts of one column only, with nothing but a count each.
    """
    out = None
    for c in SALE_COLUMNS:
        texts = feed.select(by, F.col(c).alias("text")).groupBy(by, "text").agg(F.count(F.lit(1)).alias("n"))
        one = _profile_of_texts(texts, c, by)
        out = one if out is None else out.unionByName(one)
    return out


def _profile_of_texts(texts: DataFrame, column: str, by: str) -> DataFrame:
    """The profile of one column from its distinct texts and their counts ``n``."""
    text, none = F.col("text"), F.lit(None).cast("string")
    typed = {"amount": to_double(text), "transaction_date": to_timestamp_lenient(text)}.get(column, text)
    rows = lambda where: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0))
    least, most = none, none
    if column == "amount":
        number = F.when(~F.isnan("typed"), F.col("typed"))
        least, most = F.min(number).cast("string"), F.max(number).cast("string")
    elif column == "transaction_date":
        least, most = (F.date_format(f("typed"), "yyyy-MM-dd HH:mm:ss") for f in (F.min, F.max))
    return texts.withColumn("typed", typed).groupBy(by).agg(
        F.lit(column).alias("column_name"),
        F.sum("n").alias("n_rows"),
        rows(text.isNull()).alias("nulls"),
        rows(F.col("typed").isNull()).alias("type_nulls"),
        F.count("text").alias("distinct_values"),
        F.min(F.char_length("text")).alias("min_length"),
        F.max(F.char_length("text")).alias("max_length"),
        least.alias("min_value"),
        most.alias("max_value"),
    )


def parse_failures(feed: DataFrame, by: str = "batch_id") -> DataFrame:
    """Per batch and typed column: texts that fail to type."""
    u = _unpivot(feed, by).where(F.col("column_name").isin("amount", "transaction_date"))
    failed = F.col("text").isNotNull() & F.when(
        F.col("column_name") == "amount", F.col("num").isNull()
    ).otherwise(F.col("ts").isNull())
    return (
        u.where(failed)
        .groupBy(by, "column_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("failures"),
            F.countDistinct("text").cast("bigint").alias("distinct_values"),
            F.min("text").alias("sample_text"),
        )
    )


def offending_values(feed: DataFrame, suite: Suite, by: str = "batch_id") -> DataFrame:
    """Per batch and value rule, each offending value with its row count:
    repeated values for uniqueness, out-of-set values for set rules."""
    parts = []
    for r in suite.rules:
        c = F.col(r.column)
        if r.kind == UNIQUE:
            counted = (
                feed.where(c.isNotNull()).groupBy(by, r.column).agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
            )
        elif r.kind == IN_SET:
            counted = (
                feed.where(c.isNotNull() & ~c.isin(list(r.value_set)))
                .groupBy(by, r.column).agg(F.count(F.lit(1)).alias("occurrences"))
            )
        else:
            continue
        parts.append(
            counted.select(by, F.lit(r.rule_id).alias("rule_id"),
                           F.col(r.column).cast("string").alias("offending_value"),
                           F.col("occurrences").cast("bigint").alias("occurrences"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failure_samples(feed: DataFrame, suite: Suite, k: int = 20, by: str = "batch_id") -> DataFrame:
    """Per batch and failing value rule, the k most frequent offending values."""
    vals = offending_values(feed, suite, by)
    w = Window.partitionBy(by, "rule_id").orderBy(
        F.col("occurrences").desc(), F.col("offending_value").asc()
    )
    return (
        vals.withColumn("rank_no", F.row_number().over(w))
        .where(F.col("rank_no") <= k)
        .withColumn("rank_no", F.col("rank_no").cast("int"))
    )


def category_near_misses(feed: DataFrame, rule, by: str = "batch_id") -> DataFrame:
    """Out-of-set values with their folded form and the allowed value they
    match once folded, if any. Folding runs once per distinct value."""
    c = F.col(rule.column)
    counted = (
        feed.where(c.isNotNull() & ~c.isin(list(rule.value_set)))
        .groupBy(by, rule.column).agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    )
    values = counted.select(F.col(rule.column).alias("category_value")).distinct()
    normalized = values.withColumn("normalized", folded("category_value"))
    # The allowed set is a handful of literals, folded on the driver.
    allowed = {}
    for v in rule.value_set:
        allowed.setdefault(fold_text(v), v)
    match = F.lit(None).cast("string")
    for key, v in allowed.items():
        match = F.when(F.col("normalized") == F.lit(key), F.lit(v)).otherwise(match)
    return (
        counted.withColumnRenamed(rule.column, "category_value")
        .join(normalized, "category_value")
        .select(
            by, "category_value", "normalized",
            match.alias("matched_category"),
            match.isNotNull().alias("near_miss"),
            "occurrences",
        )
    )


def late_sales(typed: DataFrame, max_lag_minutes: int = 1440, by: str = "batch_id",
               received: str = "received_at") -> DataFrame:
    """Per batch: undated rows, rows dated too long before delivery, rows
    dated after it, and the largest lag in hours."""
    rec = F.unix_micros(F.col(received).cast("timestamp"))
    dated = F.unix_micros(F.col("transaction_date"))
    lag = rec - dated
    return typed.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("transaction_date").isNull()).cast("bigint").alias("undated"),
        F.count_if(lag > F.lit(max_lag_minutes * 60_000_000)).cast("bigint").alias("late"),
        F.count_if(lag < 0).cast("bigint").alias("future"),
        (F.max(lag) / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
    )


def approx_distinct(feed: DataFrame, column: str, rsd: float = 0.01, by: str = "batch_id") -> DataFrame:
    """Rows and an estimate of distinct non-null values per batch
    (HyperLogLog++, relative standard error ``rsd``)."""
    return feed.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct(column, rsd).cast("double").alias("est_customers"),
    )


def approx_quantiles(typed: DataFrame, value: str, group: str,
                     quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the finite values per group; each result is
    a value of the group within n/accuracy ranks of the exact one."""
    v = F.col(value)
    finite = typed.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    q = F.percentile_approx(v, list(quantiles), accuracy)
    agg = finite.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
