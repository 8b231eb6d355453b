"""Reports over the stored validation history.

Stored results are nested: one record per run and batch with a statistics
struct and a list of per-rule results. Identical repeated records count once;
copies share their run_id, so they are removed by run_id. Flattening is a
generator (``inline``), so no record is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RUN_COLUMNS = ("run_id", "run_name", "run_time", "asset", "suite", "batch_id")


def distinct_runs(history: DataFrame) -> DataFrame:
    """Stored results with identical copies removed. Copies share their run_id,
    so deduplicating on run_id is enough and avoids hashing nested lists."""
    return history.dropDuplicates(["run_id"])


def flatten(history: DataFrame) -> DataFrame:
    """One row per stored result and element of its result list."""
    runs = distinct_runs(history)
    return runs.select(*RUN_COLUMNS, F.inline("results")).select(
        *RUN_COLUMNS,
        "rule_id",
        F.col("expectation_type").alias("rule_kind"),
        "column_name",
        "success",
        "element_count",
        "missing_count",
        "unexpected_count",
        "unexpected_percent",
        "observed_value",
        F.coalesce(F.size("partial_unexpected_list"), F.lit(0)).cast("int").alias("n_partial"),
    ).withColumn("n_partial", F.greatest(F.col("n_partial"), F.lit(0)))


def run_index(history: DataFrame) -> DataFrame:
    """One row per stored run with status, counts and failed rule ids,
    newest first."""
    runs = distinct_runs(history)
    failed = F.array_sort(
        F.transform(F.filter("results", lambda r: ~r["success"]), lambda r: r["rule_id"])
    )
    return runs.select(
        *RUN_COLUMNS,
        "success",
        F.col("statistics.evaluated_expectations").alias("evaluated"),
        F.col("statistics.successful_expectations").alias("passed"),
        F.col("statistics.success_percent").alias("success_percent"),
        F.coalesce(failed, F.array().cast("array<string>")).alias("failed_rules"),
    ).orderBy(F.col("run_time").desc(), F.col("run_id").asc())


def rule_failure_rates(history: DataFrame) -> DataFrame:
    """Per asset and rule: evaluations, failures, rate, total unexpected rows
    and the batch of the worst failure."""
    flat = flatten(history)
    # Worst failure per (asset, rule): largest unexpected_count, then latest
    # run_time, then smallest run_id. Negating the numbers turns this into a
    # plain ``min`` over a struct, a partial aggregate that never gathers a
    # group in one task.
    worst = F.min(
        F.when(
            ~F.col("success") & F.col("unexpected_count").isNotNull(),
            F.struct(
                (-F.col("unexpected_count")).alias("u"),
                (-F.unix_micros(F.col("run_time").cast("timestamp"))).alias("t"),
                F.col("run_id").alias("r"),
                F.col("batch_id").alias("b"),
            ),
        )
    )
    agg = flat.groupBy("asset", "rule_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("evaluations"),
        F.count_if(~F.col("success")).cast("bigint").alias("failures"),
        F.coalesce(F.sum("unexpected_count"), F.lit(0)).cast("bigint").alias("total_unexpected"),
        worst.alias("_worst"),
    )
    return agg.select(
        "asset", "rule_id", "evaluations", "failures",
        (F.col("failures") / F.col("evaluations")).alias("failure_rate"),
        "total_unexpected", F.col("_worst.b").alias("worst_batch"),
    )


def daily_quality_trend(history: DataFrame) -> DataFrame:
    """Daily pass rate per asset with a seven-calendar-day moving rate."""
    runs = distinct_runs(history).select(
        "asset", F.to_date("run_time").alias("run_day"), "success"
    )
    daily = runs.groupBy("asset", "run_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if("success").cast("bigint").alias("passed"),
    )
    day_no = F.unix_date("run_day")
    w = Window.partitionBy("asset").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "asset", "run_day", "runs", "passed",
        (F.col("passed") / F.col("runs")).alias("pass_rate"),
        (F.sum("passed").over(w) / F.sum("runs").over(w)).alias("moving_pass_rate"),
    )


def latest_status_per_batch(history: DataFrame) -> DataFrame:
    """Per asset and batch label: the latest result and the last pass."""
    runs = distinct_runs(history)
    latest = F.max(F.struct("run_time", "run_id", "success"))
    return runs.groupBy("asset", "batch_id").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.max(F.when(F.col("success"), F.col("run_time"))).alias("last_success_time"),
    ).select(
        "asset", "batch_id",
        F.col("_latest.run_id").alias("latest_run_id"),
        F.col("_latest.run_time").alias("latest_run_time"),
        F.col("_latest.success").alias("latest_success"),
        "runs", "last_success_time",
    )


def _rule_is(rule_id: str):
    return lambda r: r["rule_id"] == F.lit(rule_id)


def rule_matrix(history: DataFrame, rule_ids=("r1", "r2", "r3", "r4", "r5", "r6", "r7", "r8")) -> DataFrame:
    """One wide row per run: each rule's success side by side (null when the
    run did not evaluate it). Read from each record's own list, no pivot
    shuffle."""
    runs = distinct_runs(history)
    cols = []
    for rid in rule_ids:
        hit = F.filter("results", _rule_is(rid))
        cols.append(F.try_element_at(hit, F.lit(1))["success"].alias(rid))
    return runs.select("run_id", "run_time", "batch_id", *cols)


def batch_label_collisions(history: DataFrame) -> DataFrame:
    """Batch labels and run names carried by two or more distinct runs."""
    runs = distinct_runs(history)
    labels = runs.select(
        "run_id", "asset",
        F.explode(
            F.array(
                F.struct(F.lit("batch_id").alias("label_kind"), F.col("batch_id").alias("label")),
                F.struct(F.lit("run_name").alias("label_kind"), F.col("run_name").alias("label")),
            )
        ).alias("l"),
    ).select("run_id", "asset", "l.label_kind", "l.label")
    grouped = labels.groupBy("label_kind", "label").agg(
        F.countDistinct("run_id").cast("bigint").alias("n_runs"),
    ).where(F.col("n_runs") >= 2)
    # Lists are built only for colliding labels, after the count filtered
    # the rest out.
    members = labels.join(grouped.select("label_kind", "label"), ["label_kind", "label"], "left_semi")
    lists = members.groupBy("label_kind", "label").agg(
        F.array_sort(F.collect_set("run_id")).alias("run_ids"),
        F.array_sort(F.collect_set("asset")).alias("assets"),
    )
    return grouped.join(lists, ["label_kind", "label"])


def quality_report(history: DataFrame) -> DataFrame:
    """Every stored result's per-rule detail, newest first."""
    runs = distinct_runs(history)
    flat = runs.select(
        "run_id", "run_name", "run_time", "asset", "batch_id",
        F.col("success").alias("run_success"), F.inline("results"),
    )
    return flat.select(
        "run_id", "run_name", "run_time", "asset", "batch_id", "run_success",
        "rule_id", "expectation_type", "column_name",
        F.col("success").alias("rule_success"),
        "element_count", "unexpected_count", "unexpected_percent", "observed_value",
    ).orderBy(F.col("run_time").desc(), F.col("run_id").asc(), F.col("rule_id").asc())
