"""Report jobs over the stored validation history, and the result store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate import session
from tollgate.operators import history as hist
from tollgate.operators import shape, validate
from tollgate.plans import checks
from tollgate.plans.feed_gate import new_run_id
from tollgate.schema import ASSET
from tollgate.sinks.history import HistoryStore
from tollgate.sources.catalog import Catalog


def history_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per stored result and rule."""
    return hist.flatten(Catalog(spark, root).history())


def run_index(spark: SparkSession, root: str) -> DataFrame:
    """Front page of the quality report: every stored run, newest first."""
    return hist.run_index(Catalog(spark, root).history())


def rule_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each rule was evaluated and failed, per asset."""
    return hist.rule_failure_rates(Catalog(spark, root).history())


def daily_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily and seven-day moving pass rates per asset."""
    return hist.daily_quality_trend(Catalog(spark, root).history())


def latest_status_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Latest result and last pass of every batch label."""
    return hist.latest_status_per_batch(Catalog(spark, root).history())


def rule_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail of each rule side by side, one row per run."""
    return hist.rule_matrix(Catalog(spark, root).history())


def batch_label_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Labels shared by different runs."""
    return hist.batch_label_collisions(Catalog(spark, root).history())


def rule_trend_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Weekly failure rate of each rule per sending system, beside that of the
    week before, over the stored history and the feed: shows a sender getting
    worse. A batch belongs to the sender and week of its first row; a stored run
    without a known sender counts under null."""
    cat = Catalog(spark, root)
    stored = hist.flatten(cat.history()).join(cat.table("run_sources"), "run_id", "left").select(
        "asset", "source_system", "rule_id", "success", F.col("run_time").alias("at"))
    first = cat.feed().groupBy("batch_id").agg(F.min(F.struct("received_at", "row_id", "source_system")).alias("first"))
    current = checks.suite_results(spark, root).join(first, "batch_id").select(
        F.lit(ASSET).alias("asset"), "first.source_system", "rule_id", "success", F.col("first.received_at").alias("at"))
    weekly = stored.unionByName(current).groupBy(
        "asset", "source_system", "rule_id", F.to_date(F.date_trunc("week", "at")).alias("week_start")
    ).agg(F.count("rule_id").alias("evaluations"), F.count_if(~F.col("success")).alias("failures"))
    weekly = weekly.withColumn("failure_rate", F.col("failures") / F.col("evaluations"))
    weeks = Window.partitionBy("asset", "source_system", "rule_id").orderBy("week_start")
    follows = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return weekly.withColumn("previous_rate", F.when(follows, F.lag("failure_rate").over(weeks)))


def publish_quality_report(history: DataFrame, path: str) -> None:
    """Write the report's index and per-rule detail as report tables, the
    detail partitioned by day of run so each run's page is one folder read."""
    hist.run_index(history).write.mode("overwrite").parquet(f"{path}/index")
    (
        hist.quality_report(history)
        .withColumn("run_day", F.to_date("run_time"))
        .write.mode("overwrite").partitionBy("run_day").parquet(f"{path}/detail")
    )


def quality_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish the report tables and return the detail, newest first."""
    path = path or session.job_dir(spark, "quality-report")
    publish_quality_report(Catalog(spark, root).history(), path)
    detail = spark.read.parquet(f"{path}/detail").drop("run_day")
    return detail.orderBy(F.col("run_time").desc(), F.col("run_id").asc(), F.col("rule_id").asc())


def result_store(spark: SparkSession, root: str, run_id: str | None = None,
                 run_time: dt.datetime | None = None, path: str | None = None) -> DataFrame:
    """The history after importing the stored results and saving the current
    run twice: the second save replaces the first, other runs untouched."""
    cat = Catalog(spark, root)
    run_time = run_time or shape.capture_time()
    run_id = run_id or new_run_id(run_time)
    store = HistoryStore(spark, path or session.job_dir(spark, "result-store"))
    store.import_results(hist.flatten(cat.history()))
    results = validate.validate(shape.coerce(cat.feed()), cat.suite)
    for _ in range(2):
        store.save(results, run_id, run_time, ASSET, cat.suite.name)
    return store.load().select(
        "run_id", "run_time", "asset", "suite", "batch_id", "rule_id", "success",
        "element_count", "unexpected_count", "observed_value",
    )


# The stored results with identical copies removed (copies share run_id).
_DISTINCT_RUNS = "SELECT DISTINCT ON (run_id) * FROM validation_runs"

# What history_flatten returns: one row per stored result and rule element.
FLAT_RESULTS_SQL = f"""
WITH d AS ({_DISTINCT_RUNS}),
u AS (SELECT run_id, run_name, run_time, asset, suite, batch_id, unnest(results) AS r FROM d)
SELECT run_id, run_name, run_time, asset, suite, batch_id,
       r.rule_id AS rule_id, r.expectation_type AS rule_kind, r.column_name AS column_name,
       r.success AS success, r.element_count AS element_count, r.missing_count AS missing_count,
       r.unexpected_count AS unexpected_count, r.unexpected_percent AS unexpected_percent,
       r.observed_value AS observed_value,
       coalesce(len(r.partial_unexpected_list), 0)::INT AS n_partial
FROM u
"""

# What run_index returns: one row per run, newest first.
RUN_INDEX_SQL = f"""
WITH d AS ({_DISTINCT_RUNS})
SELECT run_id, run_name, run_time, asset, suite, batch_id, success,
       statistics.evaluated_expectations AS evaluated,
       statistics.successful_expectations AS passed,
       statistics.success_percent AS success_percent,
       coalesce(list_sort(list_transform(list_filter(results, lambda x: NOT x.success), lambda x: x.rule_id)),
                []::VARCHAR[]) AS failed_rules
FROM d ORDER BY run_time DESC, run_id
"""

# What rule_failure_rates returns per asset and rule.
RULE_FAILURE_RATES_SQL = f"""
WITH f AS ({FLAT_RESULTS_SQL}),
w AS (
  SELECT asset, rule_id, batch_id,
         row_number() OVER (PARTITION BY asset, rule_id
                            ORDER BY unexpected_count DESC, run_time DESC, run_id) AS rn
  FROM f WHERE NOT success AND unexpected_count IS NOT NULL
)
SELECT a.asset, a.rule_id, a.evaluations::BIGINT AS evaluations, a.failures::BIGINT AS failures,
       a.failures / a.evaluations AS failure_rate, a.total_unexpected::BIGINT AS total_unexpected,
       w.batch_id AS worst_batch
FROM (
  SELECT asset, rule_id, count(*) AS evaluations, count(*) FILTER (WHERE NOT success) AS failures,
         coalesce(sum(unexpected_count), 0) AS total_unexpected
  FROM f GROUP BY asset, rule_id
) a LEFT JOIN w ON w.asset = a.asset AND w.rule_id = a.rule_id AND w.rn = 1
"""

# What daily_quality_trend returns: daily and seven-day moving pass rates.
DAILY_PASS_RATES_SQL = f"""
WITH d AS ({_DISTINCT_RUNS}),
g AS (
  SELECT asset, CAST(run_time AS DATE) AS run_day, count(*) AS runs,
         count(*) FILTER (WHERE success) AS passed
  FROM d GROUP BY asset, CAST(run_time AS DATE)
)
SELECT asset, run_day, runs::BIGINT AS runs, passed::BIGINT AS passed, passed / runs AS pass_rate,
       sum(passed) OVER w / sum(runs) OVER w AS moving_pass_rate
FROM g
WINDOW w AS (PARTITION BY asset ORDER BY run_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

# What latest_status_per_batch returns per asset and batch label.
LATEST_STATUS_SQL = f"""
WITH d AS ({_DISTINCT_RUNS})
SELECT asset, batch_id,
       first(run_id ORDER BY run_time DESC, run_id DESC) AS latest_run_id,
       max(run_time) AS latest_run_time,
       first(success ORDER BY run_time DESC, run_id DESC) AS latest_success,
       count(*)::BIGINT AS runs,
       max(run_time) FILTER (WHERE success) AS last_success_time
FROM d GROUP BY asset, batch_id
"""

# What rule_matrix returns: each rule's success side by side per run.
RULE_MATRIX_SQL = f"""
WITH d AS ({_DISTINCT_RUNS})
SELECT run_id, run_time, batch_id,
       (list_filter(results, lambda x: x.rule_id = 'r1'))[1].success AS r1,
       (list_filter(results, lambda x: x.rule_id = 'r2'))[1].success AS r2,
       (list_filter(results, lambda x: x.rule_id = 'r3'))[1].success AS r3,
       (list_filter(results, lambda x: x.rule_id = 'r4'))[1].success AS r4,
       (list_filter(results, lambda x: x.rule_id = 'r5'))[1].success AS r5,
       (list_filter(results, lambda x: x.rule_id = 'r6'))[1].success AS r6,
       (list_filter(results, lambda x: x.rule_id = 'r7'))[1].success AS r7,
       (list_filter(results, lambda x: x.rule_id = 'r8'))[1].success AS r8
FROM d
"""

# What batch_label_collisions returns: labels shared by distinct runs.
SHARED_LABELS_SQL = f"""
WITH d AS ({_DISTINCT_RUNS}),
l AS (
  SELECT 'batch_id' AS label_kind, batch_id AS label, run_id, asset FROM d
  UNION ALL
  SELECT 'run_name', run_name, run_id, asset FROM d
)
SELECT label_kind, label, count(DISTINCT run_id)::BIGINT AS n_runs,
       list_sort(list(DISTINCT run_id)) AS run_ids, list_sort(list(DISTINCT asset)) AS assets
FROM l GROUP BY label_kind, label HAVING count(DISTINCT run_id) >= 2
"""

# What quality_report returns: every stored result's rule detail, newest first.
QUALITY_REPORT_SQL = f"""
WITH d AS ({_DISTINCT_RUNS}),
u AS (SELECT run_id, run_name, run_time, asset, batch_id, success AS run_success, unnest(results) AS r FROM d)
SELECT run_id, run_name, run_time, asset, batch_id, run_success,
       r.rule_id AS rule_id, r.expectation_type AS expectation_type, r.column_name AS column_name,
       r.success AS rule_success, r.element_count AS element_count,
       r.unexpected_count AS unexpected_count, r.unexpected_percent AS unexpected_percent,
       r.observed_value AS observed_value
FROM u ORDER BY run_time DESC, run_id, rule_id
"""

# What rule_trend_by_source returns.
RULE_TREND_BY_SOURCE_SQL = f"""
WITH first_rows AS (
  SELECT batch_id, source_system, received_at FROM sales_feed
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY received_at, row_id) = 1
),
evaluated AS (
  SELECT f.asset, s.source_system, f.rule_id, f.success, f.run_time::TIMESTAMP AS evaluated_at
  FROM ({FLAT_RESULTS_SQL}) f LEFT JOIN run_sources s ON s.run_id = f.run_id
  UNION ALL
  SELECT 'sales_data', b.source_system, r.rule_id, r.success, b.received_at::TIMESTAMP
  FROM ({checks.SUITE_RESULTS_SQL}) r JOIN first_rows b ON b.batch_id = r.batch_id
),
weekly AS (
  SELECT asset, source_system, rule_id, date_trunc('week', evaluated_at)::DATE AS week_start,
         count(*)::BIGINT AS evaluations, count(*) FILTER (WHERE NOT success)::BIGINT AS failures
  FROM evaluated GROUP BY ALL
)
SELECT w.*, w.failures / w.evaluations AS failure_rate, p.failures / p.evaluations AS previous_rate
FROM weekly w LEFT JOIN weekly p
  ON p.asset IS NOT DISTINCT FROM w.asset AND p.source_system IS NOT DISTINCT FROM w.source_system
 AND p.rule_id = w.rule_id AND p.week_start = w.week_start - 7
"""
