"""The gate: decide each batch's outcome and route whole batches.

Outcome, first match wins:

==========  ==============  =====================================================
status      reason          when
==========  ==============  =====================================================
error       schema          the batch could not be read as the sale columns
rejected    rules           a rule of the suite failed
error       contract        a value the target would refuse, or an extra column
error       key_conflict    a key already in the target, or held by a batch that
                            also reached this step earlier
loaded      (null)          otherwise
==========  ==============  =====================================================

Batches are judged from per-batch aggregates; rows are only ever routed by a
join to the per-batch outcome, so a row's own values never decide its route
and no batch is ever split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.contract import Contract
from tollgate.operators.contract import conflicting_batches, contract_metrics
from tollgate.operators.validate import Metric, batch_metrics, with_rule_success
from tollgate.rules import Suite

OUTCOME_COLUMNS = ("row_count", "rules_passed", "status", "reason", "route", "rows_loaded", "exit_code")


def judged_metrics(typed: DataFrame, suite: Suite, contract: Contract, by: str = "batch_id",
                   order: str | None = "received_at") -> DataFrame:
    """Suite and contract metrics per batch in one aggregation, with rule flags
    and ``contract_ok``."""
    extra = contract_metrics(contract)
    if order:
        extra.append(Metric("_order", F.col(order), "max"))
    wide = with_rule_success(batch_metrics(typed, suite, by, extra), suite)
    return wide.withColumn(
        "contract_ok",
        (F.col("too_long") == 0) & (F.col("null_required") == 0) & (F.col("bad_amount") == 0),
    )


def candidate_rows(typed: DataFrame, judged: DataFrame, by: str = "batch_id") -> DataFrame:
    """Rows of batches that pass the rules and the contract."""
    ok = judged.where(F.col("rules_ok") & F.col("contract_ok")).select(by)
    return typed.join(ok, by, "left_semi")


def status_columns(schema_error: Column, rules_ok: Column, contract_ok: Column,
                   conflict: Column, row_count: Column) -> dict[str, Column]:
    status = (
        F.when(schema_error, "error")
        .when(~rules_ok, "rejected")
        .when(~contract_ok, "error")
        .when(conflict, "error")
        .otherwise("loaded")
    )
    reason = (
        F.when(schema_error, "schema")
        .when(~rules_ok, "rules")
        .when(~contract_ok, "contract")
        .when(conflict, "key_conflict")
    )
    return {
        "status": status,
        "reason": reason,
        "route": F.when(status == "loaded", "success").otherwise("failed"),
        "rows_loaded": F.when(status == "loaded", row_count).otherwise(F.lit(0)).cast("bigint"),
        "exit_code": F.when(status == "loaded", 0).when(status == "rejected", 1).otherwise(2).cast("int"),
    }


def feed_outcomes(typed: DataFrame, suite: Suite, contract: Contract, target_keys: DataFrame,
                  by: str = "batch_id", order: str = "received_at",
                  judged: DataFrame | None = None) -> DataFrame:
    """Outcome of every batch of a typed feed: one row per batch. ``judged``
    may be given when the per-batch metrics are already computed."""
    if judged is None:
        judged = judged_metrics(typed, suite, contract, by, order)
    cand = candidate_rows(typed, judged, by)
    conflicts = conflicting_batches(cand, target_keys, by=by, order=order).withColumn("_conflict", F.lit(True))
    j = judged.join(conflicts, by, "left")
    cols = status_columns(
        F.lit(False), F.col("rules_ok"), F.col("contract_ok"),
        F.coalesce(F.col("_conflict"), F.lit(False)), F.col("row_count"),
    )
    return j.select(by, "row_count", "rules_passed", *[c.alias(n) for n, c in cols.items()])


def route_rows(rows: DataFrame, outcomes: DataFrame, by: str = "batch_id") -> DataFrame:
    """Every row with its batch's route; the per-batch side is small and
    joined by batch key only."""
    return rows.join(outcomes.select(by, "route", "status"), by, "left")


def split(rows: DataFrame, passed_batches: DataFrame, by: str = "batch_id") -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows: all rows of a passing batch and no row of a
    failing one."""
    keys = passed_batches.select(by)
    return rows.join(keys, by, "left_semi"), rows.join(keys, by, "left_anti")
