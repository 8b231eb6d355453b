"""Target-table checks made before writing: the column contract and the key.

A relational warehouse refuses over-long text, nulls in required columns and
numbers that do not fit, and a primary key refuses a repeated id. A file table
refuses none of this, so the gate counts the breaches per batch first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.contract import Contract
from tollgate.functions.typing import to_decimal
from tollgate.operators.validate import Metric


def too_long_expr(contract: Contract) -> Column:
    """True when any text column holds more code points than allowed."""
    cond = F.lit(False)
    for c in contract.columns:
        if c.data_type == "varchar" and c.max_length is not None:
            cond = cond | F.coalesce(F.char_length(F.col(c.name)) > c.max_length, F.lit(False))
    return cond


def null_required_expr(contract: Contract) -> Column:
    """True when a column the delivery must fill and may not leave null is null."""
    cond = F.lit(False)
    for c in contract.supplied():
        if not c.nullable:
            cond = cond | F.col(c.name).isNull()
    return cond


def bad_number_expr(contract: Contract) -> Column:
    """True when a non-null number does not fit its decimal type after rounding
    (NaN, infinities and overflow)."""
    cond = F.lit(False)
    for c in contract.columns:
        if c.data_type == "numeric":
            v = F.col(c.name)
            cond = cond | (v.isNotNull() & to_decimal(v, c.precision, c.scale).isNull())
    return cond


def refused_expr(contract: Contract) -> Column:
    """True when the target would refuse the row for any of these reasons."""
    return too_long_expr(contract) | null_required_expr(contract) | bad_number_expr(contract)


def contract_metrics(contract: Contract) -> list[Metric]:
    """Per-batch breach counts, to ride along in the suite's aggregation."""
    return [
        Metric("too_long", too_long_expr(contract)),
        Metric("null_required", null_required_expr(contract)),
        Metric("bad_amount", bad_number_expr(contract)),
    ]


def contract_check(typed: DataFrame, contract: Contract, by: str = "batch_id") -> DataFrame:
    """One row per batch: rows with over-long text, nulls in required columns
    and numbers that do not fit, and whether the batch meets the contract."""
    aggs = [F.count_if(F.coalesce(m.expr, F.lit(False))).cast("bigint").alias(m.name)
            for m in contract_metrics(contract)]
    out = typed.groupBy(by).agg(*aggs)
    return out.withColumn(
        "success", (F.col("too_long") == 0) & (F.col("null_required") == 0) & (F.col("bad_amount") == 0)
    )


def key_facts(per_key: DataFrame, target_keys: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Per key of ``per_key`` (distinct holder rows): its first holder by
    ``order_cols``, how many holders it has, and whether the target holds it.

    ``min`` and ``count`` are partial aggregates, so a key held by very many
    holders is reduced map-side. The target's key column is only filtered by the
    keys at hand; what is left is made distinct.
    """
    facts = per_key.groupBy(key).agg(
        F.min(F.struct(*order_cols)).alias("_first"), F.count(F.lit(1)).alias("_holders")
    )
    held = target_keys.select(key).join(per_key.select(key), key, "left_semi")
    held = held.distinct().withColumn("_in_target", F.lit(True))
    return facts.join(held, key, "left").withColumn("_in_target", F.coalesce("_in_target", F.lit(False)))


def key_conflicts(feed: DataFrame, target: DataFrame, key: str = "transaction_id",
                  by: str = "batch_id", order: str = "received_at") -> DataFrame:
    """Per batch: distinct keys already in the target, rows whose key repeats
    in the batch, and distinct keys that an earlier batch also holds.

    Earlier means smaller (``order``, batch id), whatever that batch's fate.
    Null keys never conflict. The (batch, key) groups are built once and
    joined once to per-key facts, so the feed is aggregated a single time.
    """
    per_key = (
        feed.where(F.col(key).isNotNull())
        .groupBy(by, order, key).agg(F.count(F.lit(1)).alias("_n"))
    )
    facts = key_facts(per_key, target, key, [order, by])
    joined = per_key.join(facts, key)
    counts = joined.groupBy(by).agg(
        F.count_if(F.col("_in_target")).cast("bigint").alias("in_target"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("within_batch"),
        F.count_if(F.struct(F.col(order), F.col(by)) > F.col("_first")).cast("bigint").alias("shared_earlier"),
    )
    batches = feed.select(by).distinct()
    out = batches.join(counts, by, "left").na.fill(0, ["in_target", "within_batch", "shared_earlier"])
    return out.select(
        by, "in_target", "within_batch", "shared_earlier",
        ((F.col("in_target") > 0) | (F.col("within_batch") > 0) | (F.col("shared_earlier") > 0)).alias("conflict"),
    )


def conflicting_batches(candidates: DataFrame, target_keys: DataFrame, key: str = "transaction_id",
                        by: str = "batch_id", order: str = "received_at") -> DataFrame:
    """Batches among ``candidates`` (rows of batches that reached the key
    check) whose key is in the target or held by an earlier candidate batch.
    Returns one row per conflicting batch."""
    # One row per batch or target row that holds a key: all of a key's meet in one shuffle.
    held = candidates.where(F.col(key).isNotNull()).select(key, F.struct(order, by).alias("_holder")).unionByName(
        target_keys.select(key, F.lit(None).alias("_holder")))
    same_key = Window.partitionBy(key)
    known = held.withColumns({
        "_first": F.min("_holder").over(same_key), "_in_target": F.bool_or(F.col("_holder").isNull()).over(same_key)})
    clash = F.col("_in_target") | (F.col("_holder") > F.col("_first"))
    return known.where(F.col("_holder").isNotNull() & clash).select(F.col("_holder")[by].alias(by)).distinct()


def table_audit(table: DataFrame, contract: Contract) -> DataFrame:
    """Check a stored table against its contract: per contract column the
    nulls, over-long texts and rows whose key value repeats.

    Nulls and lengths come from one aggregation over the table; key repeats
    from a count per key value, reduced map-side, summed where above one.
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n_rows")]
    for c in contract.columns:
        aggs.append(F.count_if(F.col(c.name).isNull()).cast("bigint").alias(f"nulls__{c.name}"))
        if c.data_type == "varchar" and c.max_length is not None:
            too_long = F.count_if(F.coalesce(F.char_length(c.name) > c.max_length, F.lit(False)))
        else:
            too_long = F.lit(0)
        aggs.append(too_long.cast("bigint").alias(f"long__{c.name}"))
    stats = table.agg(*aggs)
    for k in contract.keys:
        dups = (
            table.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("_c"))
            .agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("bigint").alias(f"dup__{k}"))
        )
        # Both sides hold exactly one row.
        stats = stats.join(dups, how="inner")
    rows = []
    for c in contract.columns:
        dup = F.col(f"dup__{c.name}") if c.is_key else F.lit(0).cast("bigint")
        rows.append(
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"nulls__{c.name}").alias("nulls"),
                F.col(f"long__{c.name}").alias("too_long"),
                dup.alias("duplicate_keys"),
                (
                    ((F.col(f"nulls__{c.name}") == 0) | F.lit(c.nullable))
                    & (F.col(f"long__{c.name}") == 0) & (dup == 0)
                ).alias("ok"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))
