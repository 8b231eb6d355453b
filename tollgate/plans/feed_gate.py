"""The whole run over the feed table, and the jobs built on its outcomes.

One run: type every batch, validate and contract-check all batches in one
aggregation, store the rule results, judge key conflicts, append the loaded
batches whole to the warehouse, archive every batch's raw rows by route. Each
sink writes only the run's own partition, so replaying a run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate import session
from tollgate.contract import Contract
from tollgate.operators import gate, shape, validate
from tollgate.plans import checks
from tollgate.rules import Suite
from tollgate.schema import ASSET, SALE_COLUMNS
from tollgate.sinks import archive as archive_sink
from tollgate.sinks import tables
from tollgate.sinks.history import HistoryStore
from tollgate.sinks.report import ReportIndex
from tollgate.sinks.warehouse import JdbcWarehouse, ParquetWarehouse
from tollgate.sources.catalog import Catalog


@dataclass
class Sinks:
    """Where a run writes: warehouse table, archive, result history, report and
    the per-run outcome table, all partitioned by run. By the log, a run comes
    into sight in all of them at once."""

    warehouse: ParquetWarehouse | JdbcWarehouse
    archive: str
    history: HistoryStore
    report: ReportIndex
    outcomes: str
    metrics: str
    lines: str
    rows: str
    log: tables.RunLog

    @classmethod
    def under(cls, spark: SparkSession, root: str, contract: Contract) -> "Sinks":
        log = tables.RunLog(spark, f"{root}/unfinished-runs")
        return cls(
            warehouse=ParquetWarehouse(spark, f"{root}/warehouse", contract, log=log),
            archive=f"{root}/archive",
            history=HistoryStore(spark, f"{root}/history", log),
            report=ReportIndex(spark, f"{root}/report", log),
            outcomes=f"{root}/outcomes",
            metrics=f"{root}/metrics",
            lines=f"{root}/lines",
            rows=f"{root}/rows",
            log=log,
        )

    def stage(self, df: DataFrame, table: str, run_id: str) -> DataFrame:
        """Write a run's part of one of these tables and read it back: the
        lineage ends at the shared folder, and every later step reads the
        same stored values."""
        path = getattr(self, table)
        tables.write_run(df, path, run_id)
        return tables.read_runs(df.sparkSession, path, schema=df.schema, keep_part=True).where(
            F.col(tables.PART) == run_id).drop(tables.PART)


def new_run_id(run_time: dt.datetime) -> str:
    """A unique run id; the time-formatted run name is only a label."""
    return run_time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def run_feed_gate(spark: SparkSession, feed: DataFrame, suite: Suite, contract: Contract,
                  sinks: Sinks, run_id: str, run_time: dt.datetime,
                  asset: str = ASSET, by: str = "batch_id", order: str = "received_at",
                  earlier_keys: DataFrame | None = None) -> DataFrame:
    """Gate every batch of ``feed`` (untyped sale rows) and write all sinks.
    Returns the run's outcomes, one row per batch, as stored.

    ``earlier_keys`` holds the keys of batches that reached the key check in
    earlier runs (incremental and streaming runs); they conflict like keys
    already in the warehouse."""
    session.ensure_checkpoint_dir(spark)
    with sinks.log.run(run_id):
        typed = shape.coerce(feed)
        # Per-batch metrics are small; stored per run, they end the lineage and
        # the outcome, history and sinks all use the same judged values.
        judged = sinks.stage(gate.judged_metrics(typed, suite, contract, by, order), "metrics", run_id)

        target_keys = sinks.warehouse.keys(exclude_run=run_id)
        if earlier_keys is not None:
            target_keys = target_keys.unionByName(earlier_keys.select(*target_keys.columns))
        results = validate.rule_results(judged, suite, by)
        decided = gate.feed_outcomes(typed, suite, contract, target_keys, by, order, judged=judged)
        stored = {}
        session.run_together(
            lambda: sinks.history.save(results, run_id, run_time, asset, suite.name),
            lambda: stored.setdefault("outcomes", sinks.stage(decided, "outcomes", run_id)),
        )
        outcomes = stored["outcomes"]

        loaded = outcomes.where(F.col("status") == "loaded").select(by)
        rows = typed.join(loaded, by, "left_semi")
        to_load = shape.conform(shape.stamp(rows, run_time), contract, include_defaults=True)
        raw = feed.select("row_id", by, *SALE_COLUMNS)
        session.run_together(
            lambda: sinks.warehouse.append(to_load, run_id),
            lambda: archive_sink.archive(raw, outcomes, sinks.archive, run_id, by),
            lambda: sinks.report.refresh(judged, outcomes, run_id, asset, suite, by),
        )
    return outcomes


@dataclass
class FeedRun:
    run_id: str
    run_time: dt.datetime
    sinks: Sinks
    outcomes: DataFrame
    catalog: Catalog


def feed_run(spark: SparkSession, root: str, run_time: dt.datetime | None = None,
             run_id: str | None = None, work: str | None = None) -> FeedRun:
    """Run the gate over the feed of ``root`` into a fresh set of sinks whose
    warehouse starts as the stored warehouse table."""
    cat = Catalog(spark, root)
    run_time = run_time or shape.capture_time()
    run_id = run_id or new_run_id(run_time)
    work = work or session.job_dir(spark, "feed-gate")
    sinks = Sinks.under(spark, work, cat.contract)
    sinks.warehouse.on_top_of(cat.warehouse())
    out = run_feed_gate(spark, cat.feed(), cat.suite, cat.contract, sinks, run_id, run_time)
    return FeedRun(run_id, run_time, sinks, out, cat)


def gate_feed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Whole run over the feed; one outcome row per batch."""
    return feed_run(spark, root).outcomes.select("batch_id", *gate.OUTCOME_COLUMNS)


def warehouse_append(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The warehouse table after a run appended its loaded batches."""
    run = feed_run(spark, root, run_time)
    return run.sinks.warehouse.read()


def archive_routing(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Every delivered row as archived under its batch's route by the run."""
    run = feed_run(spark, root, run_id=run_id)
    arch = archive_sink.read_archive(spark, run.sinks.archive, run.run_id)
    return arch.select("run_id", "route", "row_id", "batch_id", *SALE_COLUMNS)


def decided_outcomes(cat: Catalog) -> DataFrame:
    """The outcome of every feed batch, for reports: no sink is written."""
    return gate.feed_outcomes(
        shape.coerce(cat.feed()), cat.suite, cat.contract, cat.warehouse().select("transaction_id"))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and money a run loads, per product category."""
    cat = Catalog(spark, root)
    loaded_batches = decided_outcomes(cat).where(F.col("status") == "loaded").select("batch_id")
    rows = shape.conform(
        shape.coerce(cat.feed()).join(loaded_batches, "batch_id", "left_semi"), cat.contract, keep=("batch_id",))
    return rows.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_loaded"),
        F.countDistinct("batch_id").cast("bigint").alias("batches"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
    )


def outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """A run's batches and rows by outcome status and reason."""
    out = decided_outcomes(Catalog(spark, root))
    grouped = out.groupBy("status", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.sum("row_count").cast("bigint").alias("n_rows"),
    )
    # The grouped frame has one row per status and reason: a handful of rows.
    total = F.sum("batches").over(Window.partitionBy())
    return grouped.withColumn("share_of_batches", F.col("batches") * 100.0 / total)


def batch_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered row with its batch's route from the suite verdicts."""
    cat = Catalog(spark, root)
    typed = shape.coerce(cat.feed())
    verdicts = validate.verdicts(validate.batch_metrics(typed, cat.suite), cat.suite)
    passed = verdicts.where("success").select("batch_id")
    accepted, rejected = gate.split(cat.feed().select("row_id", "batch_id"), passed)
    return accepted.withColumn("route", F.lit("accepted")).unionByName(
        rejected.withColumn("route", F.lit("rejected"))
    ).select("row_id", "batch_id", "route")


def quarantine_rows(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The delivered rows behind failed rules as a run keeps them in the
    quarantine table, untyped, for senders to fix and resend."""
    run_id = run_id or new_run_id(shape.capture_time())
    kept = checks.quarantine(spark, root, session.job_dir(spark, "quarantine"), run_id)
    return kept.select(F.lit(run_id).alias("run_id"), "row_id", "batch_id", "source_system", "received_at",
                       *SALE_COLUMNS, "failed_rules")


def source_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per sending system of the feed: batches loaded, rejected and in error,
    rows delivered and loaded, and the share of batches loaded."""
    cat = Catalog(spark, root)
    systems = cat.feed().groupBy("batch_id").agg(F.max("source_system").alias("source_system"))
    out = decided_outcomes(cat).join(systems, "batch_id")
    return out.groupBy("source_system").agg(
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.count_if(F.col("status") == "loaded").cast("bigint").alias("loaded"),
        F.count_if(F.col("status") == "rejected").cast("bigint").alias("rejected"),
        F.count_if(F.col("status") == "error").cast("bigint").alias("errors"),
        F.sum("row_count").cast("bigint").alias("data_rows"),
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
    ).withColumn("load_rate", F.col("loaded") / F.col("batches"))


# What gate_feed_batches returns: the outcome of every feed batch, decided
# from the suite, the contract and the key (warehouse, then candidates that
# arrived earlier, ties by batch id).
FEED_OUTCOMES_SQL = f"""
WITH m AS ({checks._BATCH_METRICS_SQL}),
v AS (
  SELECT batch_id, received_at, n, {checks._RULES_PASSED} AS rules_passed,
         too_long = 0 AND null_required = 0 AND bad_amount = 0 AS contract_ok
  FROM m
),
cand AS (SELECT batch_id FROM v WHERE rules_passed = 8 AND contract_ok),
ck AS (
  SELECT DISTINCT s.batch_id, s.received_at, s.transaction_id
  FROM sales_feed s JOIN cand USING (batch_id) WHERE s.transaction_id IS NOT NULL
),
fh AS (
  SELECT transaction_id, first(batch_id ORDER BY received_at, batch_id) AS fb, count(*) AS k
  FROM ck GROUP BY transaction_id
),
conflict AS (
  SELECT batch_id FROM ck WHERE transaction_id IN (SELECT transaction_id FROM warehouse_sales)
  UNION
  SELECT ck.batch_id FROM ck JOIN fh USING (transaction_id) WHERE fh.k > 1 AND fh.fb <> ck.batch_id
),
o AS (
  SELECT v.batch_id, v.n, v.rules_passed,
         CASE WHEN v.rules_passed < 8 THEN 'rejected' WHEN NOT v.contract_ok THEN 'error'
              WHEN c.batch_id IS NOT NULL THEN 'error' ELSE 'loaded' END AS status,
         CASE WHEN v.rules_passed < 8 THEN 'rules' WHEN NOT v.contract_ok THEN 'contract'
              WHEN c.batch_id IS NOT NULL THEN 'key_conflict' END AS reason
  FROM v LEFT JOIN conflict c USING (batch_id)
)
SELECT batch_id, n::BIGINT AS row_count, rules_passed::INT AS rules_passed, status, reason,
       CASE WHEN status = 'loaded' THEN 'success' ELSE 'failed' END AS route,
       (CASE WHEN status = 'loaded' THEN n ELSE 0 END)::BIGINT AS rows_loaded,
       (CASE status WHEN 'loaded' THEN 0 WHEN 'rejected' THEN 1 ELSE 2 END)::INT AS exit_code
FROM o
"""

# What outcome_summary returns.
OUTCOME_COUNTS_SQL = f"""
WITH o AS ({FEED_OUTCOMES_SQL})
SELECT status, reason, count(*)::BIGINT AS batches, sum(row_count)::BIGINT AS n_rows,
       100.0 * count(*) / sum(count(*)) OVER () AS share_of_batches
FROM o GROUP BY status, reason
"""

# What batch_gate returns: rows routed by their batch's suite verdict.
ROWS_BY_VERDICT_SQL = f"""
WITH v AS ({checks.BATCH_VERDICTS_SQL})
SELECT s.row_id, s.batch_id, CASE WHEN v.success THEN 'accepted' ELSE 'rejected' END AS route
FROM sales_feed s JOIN v USING (batch_id)
"""

# What load_summary returns: rows and money the run loads, per category.
LOADED_BY_CATEGORY_SQL = f"""
WITH o AS ({FEED_OUTCOMES_SQL}),
t AS ({checks.TYPED_FEED_SQL})
SELECT t.product_category, count(*)::BIGINT AS rows_loaded, count(DISTINCT t.batch_id)::BIGINT AS batches,
       sum(TRY_CAST(CAST(t.amount AS VARCHAR) AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS total_amount,
       min(t.transaction_date) AS first_sale, max(t.transaction_date) AS last_sale
FROM t JOIN o USING (batch_id) WHERE o.status = 'loaded'
GROUP BY t.product_category
"""

# What source_scorecard returns.
OUTCOMES_BY_SOURCE_SQL = f"""
WITH o AS ({FEED_OUTCOMES_SQL}),
s AS (SELECT batch_id, max(source_system) AS source_system FROM sales_feed GROUP BY batch_id)
SELECT s.source_system, count(*)::BIGINT AS batches,
       count(*) FILTER (WHERE status = 'loaded')::BIGINT AS loaded,
       count(*) FILTER (WHERE status = 'rejected')::BIGINT AS rejected,
       count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
       sum(row_count)::BIGINT AS data_rows, sum(rows_loaded)::BIGINT AS rows_loaded,
       count(*) FILTER (WHERE status = 'loaded') / count(*) AS load_rate
FROM o JOIN s USING (batch_id) GROUP BY s.source_system
"""


def strict_gate_feed_batches(spark: SparkSession, root: str) -> DataFrame:
    """What the gate would decide for every feed batch under the strict suite,
    where a date counts only in the exact layout; a report, no sink written."""
    cat = Catalog(spark, root)
    suite = cat.strict_suite
    strict = {r.column: r.strict_format for r in suite.rules if r.strict_format}
    typed = shape.coerce(cat.feed(), strict_formats=strict)
    out = gate.feed_outcomes(typed, suite, cat.contract, cat.warehouse().select("transaction_id"))
    return out.select("batch_id", *gate.OUTCOME_COLUMNS)
