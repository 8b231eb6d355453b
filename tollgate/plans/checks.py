"""Per-batch checks over the feed table: typing, each rule kind, the whole
suite, verdicts, the contract and the key.

Each function takes a session and the folder of named tables and returns a
DataFrame; nothing is collected except the small rule and contract tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import session
from tollgate.operators import contract as contract_ops
from tollgate.operators import hotspots, shape, validate
from tollgate.operators.running import RunningResults
from tollgate.operators.suggest import suggest_rules
from tollgate.rules import IN_SET, MIN_BETWEEN, UNIQUE, Suite, not_null
from tollgate.schema import SALE_COLUMNS
from tollgate.sinks import tables
from tollgate.sources.catalog import Catalog


def typed_feed(cat: Catalog, suite: Suite | None = None) -> DataFrame:
    """The feed typed by column name; a suite's strict formats apply."""
    strict = {}
    if suite is not None:
        strict = {r.column: r.strict_format for r in suite.rules if r.strict_format}
    return shape.coerce(cat.feed(), strict_formats=strict)


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Sale text typed by column name; bad values become null, never errors."""
    typed = typed_feed(Catalog(spark, root))
    return typed.select("row_id", "batch_id", *SALE_COLUMNS)


def tag_batches(spark: SparkSession, root: str, run_time: dt.datetime | None = None,
                asset: str = "sales_data") -> DataFrame:
    """Every row labelled with asset, batch and the run's name and time."""
    run_time = run_time or shape.capture_time()
    feed = Catalog(spark, root).feed()
    tagged = shape.tag_batches(feed, run_time, asset)
    return tagged.select(
        "row_id", "asset", "batch_id", "run_name", "run_time", *SALE_COLUMNS
    )


def ingestion_stamp(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """Typed rows with one load time for the whole run."""
    return shape.stamp(coerce_types(spark, root), at)


def _single_kind(cat: Catalog, kind: str) -> Suite:
    return Suite(cat.suite.name, tuple(r for r in cat.suite.rules if r.kind == kind))


def rule_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and sale column: nulls after typing."""
    cat = Catalog(spark, root)
    suite = Suite("not_null", tuple(not_null(c, c) for c in SALE_COLUMNS))
    wide = validate.batch_metrics(typed_feed(cat), suite)
    res = validate.rule_results(wide, suite)
    return res.select(
        "batch_id", "column_name", "element_count", "missing_count",
        "unexpected_count", "unexpected_percent", "success",
    )


def rule_unique(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows whose transaction id repeats inside the batch."""
    cat = Catalog(spark, root)
    suite = _single_kind(cat, UNIQUE)
    wide = validate.batch_metrics(cat.feed(), suite)
    r = suite.rules[0]
    cols = validate.rule_columns(r)
    return wide.select(
        "batch_id",
        cols["element_count"].alias("element_count"),
        cols["missing_count"].alias("missing_count"),
        cols["unexpected_count"].alias("unexpected_count"),
        cols["unexpected_percent"].alias("unexpected_percent"),
        F.coalesce(F.col(f"_dupvals__{r.rule_id}"), F.lit(0)).cast("bigint").alias("duplicated_values"),
        cols["success"].alias("success"),
    )


def rule_in_set(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: categories outside the approved set (exact comparison)."""
    cat = Catalog(spark, root)
    suite = _single_kind(cat, IN_SET)
    res = validate.validate(cat.feed(), suite)
    return res.select(
        "batch_id", "element_count", "missing_count", "unexpected_count",
        "unexpected_percent", "success",
    )


def rule_min_between(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: the smallest typed amount against the rule's bounds."""
    cat = Catalog(spark, root)
    suite = _single_kind(cat, MIN_BETWEEN)
    res = validate.validate(typed_feed(cat), suite)
    return res.select("batch_id", "element_count", "missing_count", "observed_value", "success")


def suite_results(spark: SparkSession, root: str) -> DataFrame:
    """Every rule of the suite on every batch: one row per batch and rule."""
    cat = Catalog(spark, root)
    return validate.validate(typed_feed(cat), cat.suite)


def growing_feed_results(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """After each day on which rows arrive, the suite over the whole feed so far as one
    data set. Each day's run reads its own rows and what earlier days left behind."""
    cat = Catalog(spark, root)
    path = path or session.job_dir(spark, "growing-feed")
    # The feed is dealt out by day once, as it would arrive.
    cat.feed().withColumn("day", F.date_format("received_at", "yyyy-MM-dd")).write.partitionBy("day").parquet(f"{path}/arrivals")
    arrivals = spark.read.option("basePath", f"{path}/arrivals")
    with RunningResults(spark, path, cat.suite) as kept:
        for day in tables.values_of(spark, f"{path}/arrivals"):
            kept.add(shape.coerce(arrivals.parquet(f"{path}/arrivals/day={day}")), day)
    return kept.results().select(F.col("part").cast("date").alias("day"), "rule_id", "element_count", "missing_count",
                                 "unexpected_count", "unexpected_percent", "observed_value", "success")


def failure_hotspots(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """What the rows behind each failed rule have in common: the senders, customers,
    categories, days and hours where its failures pile up."""
    cat = Catalog(spark, root)
    at = F.col("received_at")
    attributes = {
        "source_system": F.col("source_system"), "customer_id": F.col("customer_id"), "product_category": F.col("product_category"),
        "arrival_date": F.date_format(at, "yyyy-MM-dd"), "arrival_hour": F.date_format(at, "HH"),
    }
    return hotspots.failure_hotspots(validate.with_failed_rules(typed_feed(cat), cat.suite), cat.suite, attributes, k)


def suggest_suite(spark: SparkSession, root: str, max_values: int = 20) -> DataFrame:
    """A first suite for tables that have none: the rules that each passes as it is."""
    cat = Catalog(spark, root)
    found = [
        (name, r.column, r.kind, list(r.value_set) if r.value_set else None, r.min_value)
        for name in ("warehouse_sales", "customer", "supplier", "part", "orders", "lineitem")
        for r in suggest_rules(cat.table(name), max_values)
    ]
    return spark.createDataFrame(
        found, "table_name string, column_name string, expectation_type string, value_set array<string>, min_value double")


def strict_suite_results(spark: SparkSession, root: str) -> DataFrame:
    """The strict suite, whose date rule accepts only the exact layout."""
    cat = Catalog(spark, root)
    suite = cat.strict_suite
    res = validate.validate(typed_feed(cat, suite), suite)
    return res.select(
        "batch_id", "rule_id", "element_count", "missing_count",
        "unexpected_count", "observed_value", "success",
    )


def batch_verdict(spark: SparkSession, root: str) -> DataFrame:
    """One pass or fail per batch from all rules of the suite."""
    cat = Catalog(spark, root)
    wide = validate.batch_metrics(typed_feed(cat), cat.suite)
    return validate.verdicts(wide, cat.suite)


def violating_rows(cat: Catalog) -> DataFrame:
    """Untyped feed rows that break a row-level rule, with the broken rules."""
    bad = validate.row_violations(typed_feed(cat), cat.suite).select("row_id", "batch_id", "failed_rules")
    return cat.feed().join(bad, ["row_id", "batch_id"])


def quarantine(spark: SparkSession, root: str, path: str, run_id: str) -> DataFrame:
    """Write the violating rows, untyped and with their broken rules, to the
    quarantine table (one part per run) and return what the run wrote."""
    rows = violating_rows(Catalog(spark, root))
    tables.write_run(rows, path, run_id)
    return tables.read_runs(spark, path, schema=rows.schema, keep_part=True).where(
        F.col(tables.PART) == run_id).drop(tables.PART)


def row_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every row that breaks a row-level rule, with the rules it breaks, as
    kept in the quarantine table."""
    path = session.job_dir(spark, "quarantine") + "/rows"
    stored = quarantine(spark, root, path, "current")
    return stored.select("row_id", "batch_id", "failed_rules")


def contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: values the warehouse would refuse."""
    cat = Catalog(spark, root)
    return contract_ops.contract_check(typed_feed(cat), cat.contract)


def contract_conform(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows shaped as the warehouse stores them."""
    cat = Catalog(spark, root)
    return shape.conform(typed_feed(cat), cat.contract, keep=("row_id", "batch_id"))


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: key clashes with the warehouse, inside and between batches."""
    cat = Catalog(spark, root)
    return contract_ops.key_conflicts(cat.feed(), cat.warehouse())


def amount_precision_loss(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose finite typed amount changes when stored at two decimals."""
    cat = Catalog(spark, root)
    amt = cat.contract.column("amount")
    feed = cat.feed()
    typed = F.col("amount").try_cast("double")
    stored = typed.try_cast(f"decimal({amt.precision},{amt.scale})")
    out = feed.select(
        "row_id", "batch_id", F.col("amount").alias("amount_text"),
        typed.alias("amount"), stored.alias("stored"),
    )
    finite = F.col("amount").isNotNull() & ~F.isnan("amount") & (F.abs("amount") != float("inf"))
    changed = F.col("stored").isNull() | (F.col("stored").cast("double") != F.col("amount"))
    return out.where(finite & changed)


def warehouse_contract_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether the warehouse table as it stands meets its contract and key."""
    cat = Catalog(spark, root)
    return contract_ops.table_audit(cat.warehouse(), cat.contract)


# What rule_unique returns, stated over the raw tables (DuckDB dialect).
REPEATED_IDS_PER_BATCH_SQL = """
WITH g AS (
  SELECT batch_id, transaction_id, count(*) AS c FROM sales_feed GROUP BY batch_id, transaction_id
), s AS (
  SELECT batch_id,
         sum(c) AS n,
         coalesce(sum(c) FILTER (WHERE transaction_id IS NULL), 0) AS nulls,
         coalesce(sum(c) FILTER (WHERE transaction_id IS NOT NULL AND c > 1), 0) AS rep,
         count(*) FILTER (WHERE transaction_id IS NOT NULL AND c > 1) AS vals
  FROM g GROUP BY batch_id
)
SELECT batch_id, n::BIGINT AS element_count, nulls::BIGINT AS missing_count,
       rep::BIGINT AS unexpected_count,
       CASE WHEN n - nulls = 0 THEN NULL ELSE 100.0 * rep / (n - nulls) END AS unexpected_percent,
       vals::BIGINT AS duplicated_values, rep = 0 AS success
FROM s
"""

# What rule_in_set returns: categories outside the r5 value set, exact match.
CATEGORIES_OUTSIDE_SET_SQL = """
WITH vs AS (
  SELECT value_set FROM suite_rules WHERE suite = 'sales_data_suite' AND rule_id = 'r5' LIMIT 1
), f AS (
  SELECT batch_id, product_category,
         product_category IS NOT NULL
         AND NOT list_contains((SELECT value_set FROM vs), product_category) AS bad
  FROM sales_feed
)
SELECT batch_id, count(*)::BIGINT AS element_count,
       count(*) FILTER (WHERE product_category IS NULL)::BIGINT AS missing_count,
       count(*) FILTER (WHERE bad)::BIGINT AS unexpected_count,
       CASE WHEN count(product_category) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE bad) / count(product_category) END AS unexpected_percent,
       count(*) FILTER (WHERE bad) = 0 AS success
FROM f GROUP BY batch_id
"""

# What key_conflicts returns: clashes with the warehouse, inside a batch and
# with a batch received earlier (ties broken by batch id).
KEY_CLASHES_PER_BATCH_SQL = """
WITH k AS (
  SELECT batch_id, received_at, transaction_id, count(*) AS c
  FROM sales_feed WHERE transaction_id IS NOT NULL
  GROUP BY batch_id, received_at, transaction_id
), first_holder AS (
  SELECT transaction_id, batch_id FROM (
    SELECT transaction_id, batch_id,
           row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, batch_id) AS rn
    FROM k) WHERE rn = 1
), t AS (
  SELECT batch_id, count(*) AS n FROM k
  WHERE transaction_id IN (SELECT transaction_id FROM warehouse_sales) GROUP BY batch_id
), w AS (
  SELECT batch_id, sum(c) FILTER (WHERE c > 1) AS n FROM k GROUP BY batch_id
), s AS (
  SELECT k.batch_id, count(*) AS n FROM k JOIN first_holder f USING (transaction_id)
  WHERE f.batch_id <> k.batch_id GROUP BY k.batch_id
), b AS (SELECT DISTINCT batch_id FROM sales_feed)
SELECT b.batch_id, coalesce(t.n, 0)::BIGINT AS in_target, coalesce(w.n, 0)::BIGINT AS within_batch,
       coalesce(s.n, 0)::BIGINT AS shared_earlier,
       coalesce(t.n, 0) + coalesce(w.n, 0) + coalesce(s.n, 0) > 0 AS conflict
FROM b LEFT JOIN t USING (batch_id) LEFT JOIN w USING (batch_id) LEFT JOIN s USING (batch_id)
"""

# What warehouse_contract_audit returns for the six declared columns.
WAREHOUSE_AGAINST_CONTRACT_SQL = """
WITH n AS (SELECT count(*) AS n FROM warehouse_sales),
dups AS (
  SELECT coalesce(sum(c), 0) AS d FROM (
    SELECT transaction_id, count(*) AS c FROM warehouse_sales
    WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
),
m AS (
  SELECT 'transaction_id' AS column_name,
         count(*) FILTER (WHERE transaction_id IS NULL) AS nulls,
         count(*) FILTER (WHERE length(transaction_id) > 100) AS too_long FROM warehouse_sales
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL),
         count(*) FILTER (WHERE length(customer_id) > 100) FROM warehouse_sales
  UNION ALL SELECT 'product_category', count(*) FILTER (WHERE product_category IS NULL),
         count(*) FILTER (WHERE length(product_category) > 50) FROM warehouse_sales
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL), 0 FROM warehouse_sales
  UNION ALL SELECT 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL), 0 FROM warehouse_sales
  UNION ALL SELECT 'ingestion_timestamp', count(*) FILTER (WHERE ingestion_timestamp IS NULL), 0 FROM warehouse_sales
)
SELECT m.column_name, n.n::BIGINT AS n_rows, m.nulls::BIGINT AS nulls, m.too_long::BIGINT AS too_long,
       (CASE WHEN tc.is_key THEN dups.d ELSE 0 END)::BIGINT AS duplicate_keys,
       (m.nulls = 0 OR tc.nullable) AND m.too_long = 0
         AND (CASE WHEN tc.is_key THEN dups.d ELSE 0 END) = 0 AS ok
FROM m JOIN target_columns tc USING (column_name), n, dups
"""


def rule_failures_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per sending system and rule: batches checked, batches failing the rule,
    the failure rate and the rows behind the failures, to show each sender
    which rule it breaks most."""
    cat = Catalog(spark, root)
    results = validate.validate(typed_feed(cat), cat.suite)
    systems = cat.feed().groupBy("batch_id").agg(F.max("source_system").alias("source_system"))
    joined = results.join(systems, "batch_id")
    return joined.groupBy("source_system", "rule_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.count_if(~F.col("success")).cast("bigint").alias("failed_batches"),
        F.coalesce(F.sum(F.when(~F.col("success"), F.col("unexpected_count"))), F.lit(0)).cast("bigint")
        .alias("unexpected_rows"),
    ).withColumn("failure_rate", F.col("failed_batches") / F.col("batches"))


# The standard casts in DuckDB terms: a number may carry a trailing d or f
# type suffix; a date may be a bare year or year and month (the first
# instant of that year or month); otherwise DuckDB's own casts agree on the
# delivered texts. "{c}" stands for the text column.
_AMOUNT_CAST = r"""TRY_CAST(regexp_replace({c}, '^(\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[dDfF](\s*)$', '\1\2')
                AS DOUBLE)"""
_DATE_CAST = r"""CASE WHEN regexp_full_match(trim({c}), '\d{4}')
              THEN TRY_CAST(trim({c}) || '-01-01' AS TIMESTAMP)
            WHEN regexp_full_match(trim({c}), '\d{4}-\d{1,2}')
              THEN TRY_CAST(trim({c}) || '-01' AS TIMESTAMP)
            ELSE TRY_CAST({c} AS TIMESTAMP) END"""


def typed_sql(source: str, keep: str) -> str:
    """Rows of ``source`` with amount and date typed; ``keep`` lists the
    columns carried along."""
    return f"""
SELECT {keep}, transaction_id, customer_id, product_category,
       amount AS amount_text, transaction_date AS date_text,
       {_AMOUNT_CAST.replace("{c}", "amount")} AS amount,
       {_DATE_CAST.replace("{c}", "transaction_date")} AS transaction_date
FROM ({source})
"""


# The feed typed as the standard casts type it.
TYPED_FEED_SQL = typed_sql("SELECT * FROM sales_feed", "row_id, batch_id, source_system, received_at")

# What coerce_types returns.
TYPED_SALES_SQL = f"""
SELECT row_id, batch_id, transaction_id, customer_id, product_category, amount, transaction_date
FROM ({TYPED_FEED_SQL})
"""

def batch_metrics_sql(typed: str, key: str = "batch_id", order: str = "received_at") -> str:
    """Per batch of ``typed`` rows, every count the shipped suite and the
    contract need."""
    return f"""
WITH t AS ({typed}),
g AS (SELECT {key}, transaction_id, count(*) AS c FROM t GROUP BY {key}, transaction_id),
u AS (
  SELECT {key}, coalesce(sum(c) FILTER (WHERE transaction_id IS NOT NULL AND c > 1), 0) AS dup
  FROM g GROUP BY {key}
)
SELECT m.*, u.dup FROM (
  SELECT {key}, max({order}) AS {order}, count(*) AS n,
         count(*) FILTER (WHERE transaction_id IS NULL) AS n1,
         count(*) FILTER (WHERE customer_id IS NULL) AS n3,
         count(*) FILTER (WHERE product_category IS NULL) AS n4,
         count(*) FILTER (WHERE product_category IS NOT NULL AND product_category NOT IN
                          ('Electronics', 'Apparel', 'Home', 'Books', 'Beauty')) AS out5,
         count(*) FILTER (WHERE amount IS NULL) AS n6,
         min(amount) AS min7,
         count(*) FILTER (WHERE transaction_date IS NULL) AS n8,
         count(*) FILTER (WHERE coalesce(length(transaction_id) > 100, false)
                             OR coalesce(length(customer_id) > 100, false)
                             OR coalesce(length(product_category) > 50, false)) AS too_long,
         count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR product_category IS NULL
                             OR amount IS NULL OR transaction_date IS NULL) AS null_required,
         count(*) FILTER (WHERE amount IS NOT NULL
                             AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(12, 2)) IS NULL) AS bad_amount
  FROM t GROUP BY {key}
) m JOIN u USING ({key})
"""


_BATCH_METRICS_SQL = batch_metrics_sql(TYPED_FEED_SQL)

_PCT = "CASE WHEN {d} = 0 THEN NULL ELSE 100.0 * {n} / {d} END"
_MIN_OK = "coalesce(min7 IS NOT NULL AND NOT isnan(min7) AND min7 >= 0.01, false)"

def suite_results_sql(metrics: str, key: str = "batch_id") -> str:
    """One row per batch and rule of the shipped suite, from per-batch
    metrics (as :func:`batch_metrics_sql` gives them)."""
    return f"""
WITH m AS ({metrics})
SELECT {key}, 'r1' AS rule_id, 'expect_column_values_to_not_be_null' AS rule_kind, 'transaction_id' AS column_name,
       n::BIGINT AS element_count, n1::BIGINT AS missing_count, n1::BIGINT AS unexpected_count,
       {_PCT.format(n="n1", d="n")} AS unexpected_percent, NULL::DOUBLE AS observed_value, n1 = 0 AS success FROM m
UNION ALL SELECT {key}, 'r2', 'expect_column_values_to_be_unique', 'transaction_id', n, n1, dup,
       {_PCT.format(n="dup", d="(n - n1)")}, NULL, dup = 0 FROM m
UNION ALL SELECT {key}, 'r3', 'expect_column_values_to_not_be_null', 'customer_id', n, n3, n3,
       {_PCT.format(n="n3", d="n")}, NULL, n3 = 0 FROM m
UNION ALL SELECT {key}, 'r4', 'expect_column_values_to_not_be_null', 'product_category', n, n4, n4,
       {_PCT.format(n="n4", d="n")}, NULL, n4 = 0 FROM m
UNION ALL SELECT {key}, 'r5', 'expect_column_values_to_be_in_set', 'product_category', n, n4, out5,
       {_PCT.format(n="out5", d="(n - n4)")}, NULL, out5 = 0 FROM m
UNION ALL SELECT {key}, 'r6', 'expect_column_values_to_not_be_null', 'amount', n, n6, n6,
       {_PCT.format(n="n6", d="n")}, NULL, n6 = 0 FROM m
UNION ALL SELECT {key}, 'r7', 'expect_column_min_to_be_between', 'amount', n, n6, NULL, NULL, min7,
       {_MIN_OK} FROM m
UNION ALL SELECT {key}, 'r8', 'expect_column_values_to_not_be_null', 'transaction_date', n, n8, n8,
       {_PCT.format(n="n8", d="n")}, NULL, n8 = 0 FROM m
"""


# What suite_results returns: every rule of the shipped suite on every batch.
SUITE_RESULTS_SQL = suite_results_sql(_BATCH_METRICS_SQL)

_RULES_PASSED = f"""(
  (n1 = 0)::INT + (dup = 0)::INT + (n3 = 0)::INT + (n4 = 0)::INT + (out5 = 0)::INT
  + (n6 = 0)::INT + ({_MIN_OK})::INT + (n8 = 0)::INT)"""

# What batch_verdict returns.
BATCH_VERDICTS_SQL = f"""
WITH m AS ({_BATCH_METRICS_SQL})
SELECT batch_id, n::BIGINT AS row_count, 8 AS rules_evaluated, {_RULES_PASSED}::INT AS rules_passed,
       100.0 * {_RULES_PASSED} / 8 AS success_percent, {_RULES_PASSED} = 8 AS success
FROM m
"""

# What rule_not_null returns: nulls after typing per batch and sale column.
NULLS_AFTER_TYPING_SQL = f"""
WITH m AS ({_BATCH_METRICS_SQL}),
c AS (
  SELECT batch_id, n, unnest(['transaction_id', 'customer_id', 'product_category', 'amount', 'transaction_date'])
         AS column_name, unnest([n1, n3, n4, n6, n8]) AS nulls FROM m
)
SELECT batch_id, column_name, n::BIGINT AS element_count, nulls::BIGINT AS missing_count,
       nulls::BIGINT AS unexpected_count, {_PCT.format(n="nulls", d="n")} AS unexpected_percent, nulls = 0 AS success
FROM c
"""

# What rule_min_between returns.
SMALLEST_AMOUNT_SQL = f"""
WITH m AS ({_BATCH_METRICS_SQL})
SELECT batch_id, n::BIGINT AS element_count, n6::BIGINT AS missing_count, min7 AS observed_value,
       {_MIN_OK} AS success
FROM m
"""

# What contract_check returns.
CONTRACT_BREACHES_SQL = f"""
WITH m AS ({_BATCH_METRICS_SQL})
SELECT batch_id, too_long::BIGINT AS too_long, null_required::BIGINT AS null_required,
       bad_amount::BIGINT AS bad_amount, too_long = 0 AND null_required = 0 AND bad_amount = 0 AS success
FROM m
"""

# What contract_conform returns: amounts rounded half away from zero to cents.
STORED_FORM_SQL = f"""
SELECT row_id, batch_id, transaction_id, customer_id, product_category,
       TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(12, 2)) AS amount, transaction_date
FROM ({TYPED_FEED_SQL})
"""

# What amount_precision_loss returns.
ROUNDED_AMOUNTS_SQL = f"""
SELECT row_id, batch_id, amount_text, amount, stored FROM (
  SELECT row_id, batch_id, amount_text, amount,
         TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(12, 2)) AS stored
  FROM ({TYPED_FEED_SQL})
) WHERE amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount)
  AND (stored IS NULL OR CAST(stored AS DOUBLE) <> amount)
"""

# What row_violations returns.
ROWS_BREAKING_RULES_SQL = f"""
WITH t AS ({TYPED_FEED_SQL}),
g AS (SELECT batch_id, transaction_id, count(*) AS c FROM t WHERE transaction_id IS NOT NULL GROUP BY ALL),
r AS (
  SELECT t.row_id, t.batch_id, list_filter([
    CASE WHEN t.transaction_id IS NULL THEN 'r1' END,
    CASE WHEN g.c > 1 THEN 'r2' END,
    CASE WHEN t.customer_id IS NULL THEN 'r3' END,
    CASE WHEN t.product_category IS NULL THEN 'r4' END,
    CASE WHEN t.product_category NOT IN ('Electronics', 'Apparel', 'Home', 'Books', 'Beauty') THEN 'r5' END,
    CASE WHEN t.amount IS NULL THEN 'r6' END,
    CASE WHEN t.amount < 0.01 AND NOT isnan(t.amount) THEN 'r7' END,
    CASE WHEN t.transaction_date IS NULL THEN 'r8' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM t LEFT JOIN g ON g.batch_id = t.batch_id AND g.transaction_id = t.transaction_id
)
SELECT row_id, batch_id, failed_rules FROM r WHERE len(failed_rules) > 0
"""


# What strict_suite_results returns: r8 counts a date only in the exact
# layout yyyy-MM-dd HH:mm:ss and a real calendar date and time.
STRICT_SUITE_RESULTS_SQL = f"""
WITH s AS (
  SELECT batch_id, count(*) FILTER (WHERE NOT coalesce(
           regexp_full_match(date_text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           AND try_strptime(date_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS n8s
  FROM ({TYPED_FEED_SQL}) GROUP BY batch_id
),
r AS ({SUITE_RESULTS_SQL})
SELECT r.batch_id, r.rule_id, r.element_count,
       CASE WHEN r.rule_id = 'r8' THEN s.n8s::BIGINT ELSE r.missing_count END AS missing_count,
       CASE WHEN r.rule_id = 'r8' THEN s.n8s::BIGINT ELSE r.unexpected_count END AS unexpected_count,
       r.observed_value,
       CASE WHEN r.rule_id = 'r8' THEN s.n8s = 0 ELSE r.success END AS success
FROM r JOIN s USING (batch_id)
"""

# What rule_failures_by_source returns.
RULE_FAILURES_BY_SOURCE_SQL = f"""
WITH r AS ({SUITE_RESULTS_SQL}),
s AS (SELECT batch_id, max(source_system) AS source_system FROM sales_feed GROUP BY batch_id)
SELECT s.source_system, r.rule_id, count(*)::BIGINT AS batches,
       count(*) FILTER (WHERE NOT r.success)::BIGINT AS failed_batches,
       coalesce(sum(r.unexpected_count) FILTER (WHERE NOT r.success), 0)::BIGINT AS unexpected_rows,
       count(*) FILTER (WHERE NOT r.success) / count(*) AS failure_rate
FROM r JOIN s USING (batch_id) GROUP BY s.source_system, r.rule_id
"""

# What growing_feed_results returns: the suite over all rows up to each day's end.
GROWING_FEED_SQL = f"""
WITH days AS (SELECT DISTINCT received_at::DATE AS day FROM sales_feed),
t AS (SELECT f.*, days.day FROM ({TYPED_FEED_SQL}) f JOIN days ON f.received_at::DATE <= days.day),
r AS ({suite_results_sql(batch_metrics_sql("SELECT * FROM t", "day"), "day")})
SELECT day, rule_id, element_count, missing_count, unexpected_count, unexpected_percent, observed_value, success FROM r
"""

# What failure_hotspots returns.
FAILURE_HOTSPOTS_SQL = f"""
WITH v AS ({ROWS_BREAKING_RULES_SQL}),
a AS (
  SELECT s.row_id, v.failed_rules, unnest([
    {{'n': 'arrival_date', 'v': strftime(received_at, '%Y-%m-%d')}}, {{'n': 'arrival_hour', 'v': strftime(received_at, '%H')}},
    {{'n': 'customer_id', 'v': customer_id}}, {{'n': 'product_category', 'v': product_category}}, {{'n': 'source_system', 'v': source_system}}]) AS x
  FROM sales_feed s LEFT JOIN v USING (row_id)
),
seg AS (
  SELECT x.n AS attribute_1, x.v AS value_1, NULL AS attribute_2, NULL AS value_2, failed_rules FROM a
  UNION ALL
  SELECT a.x.n, a.x.v, b.x.n, b.x.v, a.failed_rules FROM a JOIN a b ON a.row_id = b.row_id AND a.x.n < b.x.n
),
r AS (SELECT DISTINCT rule_id, column_name FROM suite_rules WHERE suite = 'sales_data_suite'),
t AS (SELECT rule_id, count(*) FILTER (WHERE list_contains(failed_rules, rule_id)) AS bad, (SELECT count(*) FROM sales_feed) AS n FROM v, r GROUP BY rule_id),
g AS (
  SELECT r.rule_id, attribute_1, value_1, attribute_2, value_2, count(*) AS n_rows,
         count(*) FILTER (WHERE list_contains(failed_rules, r.rule_id)) AS violations
  FROM seg, r WHERE attribute_1 <> column_name AND attribute_2 IS DISTINCT FROM column_name
  GROUP BY ALL
),
e AS (SELECT g.*, violations::HUGEINT * t.n - n_rows::HUGEINT * t.bad AS beyond, t.n FROM g JOIN t USING (rule_id)),
o AS (
  SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY beyond DESC, attribute_1 NULLS FIRST, value_1 NULLS FIRST,
                               attribute_2 NULLS FIRST, value_2 NULLS FIRST) AS rank_no
  FROM e WHERE beyond > 0
)
SELECT rule_id, rank_no::INT AS rank_no, attribute_1, value_1, attribute_2, value_2, n_rows, violations, beyond / n AS excess
FROM o WHERE rank_no <= 20
"""
