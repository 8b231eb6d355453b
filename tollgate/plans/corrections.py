"""Jobs that put right what a run of the gate did: repair batches that it rejected, and
take back what a source loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import session
from tollgate.operators import profile, shape
from tollgate.plans.feed_gate import FeedRun, feed_run, run_feed_gate
from tollgate.rules import IN_SET
from tollgate.schema import SALE_COLUMNS
from tollgate.sinks import tables


def repair(run: FeedRun, rejected: DataFrame, path: str, run_id: str) -> DataFrame:
    """``rejected`` feed rows with near misses put right, and of equal rows of a batch only
    the first. Every row that is changed or dropped is kept under ``path`` as delivered,
    with what became of it."""
    rule = run.catalog.suite.of_kind(IN_SET)[0]
    misses = profile.category_near_misses(rejected, rule).where("near_miss").select(
        "batch_id", F.col("category_value").alias(rule.column), "matched_category")
    matched = rejected.join(misses, ["batch_id", rule.column], "left").withColumn(
        "repaired", F.coalesce("matched_category", rule.column))
    values = ["batch_id", *["repaired" if c == rule.column else c for c in SALE_COLUMNS]]
    first = matched.groupBy(*values).agg(F.min(F.struct("row_id", "source_system", "received_at")).alias("first"))
    kept = first.select("first.*", "batch_id", *[F.col("repaired").alias(c) if c == rule.column else c for c in SALE_COLUMNS])
    stays = kept.select("row_id", F.lit(True).alias("stays"))
    changes = matched.join(stays, "row_id", "left").where("matched_category is not null or stays is null").select(
        "row_id", "batch_id", *SALE_COLUMNS, "matched_category", F.col("stays").isNull().alias("dropped"))
    tables.write_run(changes, path, run_id)
    return kept


def repair_rejected_batches(spark: SparkSession, root: str) -> DataFrame:
    """After a run over the feed, repair the batches whose rules failed and run the gate
    over them again; one row per repaired batch with its new outcome."""
    work = session.job_dir(spark, "repaired-batches")
    run = feed_run(spark, root, work=work)
    again, path = f"{run.run_id}-repaired", f"{work}/repairs"
    rejected = run.outcomes.where(F.col("status") == "rejected")
    rows = repair(run, run.catalog.feed().join(rejected, "batch_id", "left_semi"), path, again)
    rows = session.checkpoint(rows)
    run_feed_gate(spark, rows, run.catalog.suite, run.catalog.contract, run.sinks, again, run.run_time)
    changes = tables.read_runs(spark, path).groupBy("batch_id").agg(
        F.count("matched_category").alias("recategorised"), F.count_if("dropped").alias("dropped"))
    report = run.sinks.report.read().where(F.col("run_id") == again)
    return rejected.select("batch_id", "row_count").join(changes, "batch_id", "left").join(report, "batch_id").select(
        "batch_id", "row_count", F.coalesce("recategorised", F.lit(0)).alias("recategorised"),
        F.coalesce("dropped", F.lit(0)).alias("dropped"), "failed_rules", "status", "reason", "rows_loaded")


def recall(spark: SparkSession, run: FeedRun, source: str | None = None) -> DataFrame:
    """Take back the batches that ``source`` loaded in ``run`` and load those that only they
    had blocked. By default it is the source with most rows loaded.

    The run is written anew without the source's batches, under a name of its own, and
    takes the old one's place in one step: readers see the one or the other. Returns the
    batches that leave or enter the warehouse. The source's batches keep their place in
    the old run's archive.
    """
    feed = run.catalog.feed()
    sent = feed.groupBy("batch_id").agg(F.min(F.struct("received_at", "row_id", "source_system")).alias("first"))
    # Stored, so that its size is known: a short list is sent to the feed's rows, which stay where they are.
    senders = f"{session.job_dir(spark, 'recall')}/senders"
    sent.select("batch_id", "first.source_system").write.parquet(senders)
    sent = spark.read.parquet(senders)
    before = run.outcomes.join(sent, "batch_id")
    if source is None:
        most = before.groupBy("source_system").agg(F.sum("rows_loaded").alias("n")).orderBy(F.desc("n"), "source_system").first()
        source = most["source_system"] if most else ""
    others = feed.join(sent.where(F.col("source_system") == source), "batch_id", "left_anti")
    new = f"{run.run_id}-without-{source}"
    with run.sinks.log.in_place_of(run.run_id, new):
        after = run_feed_gate(spark, others, run.catalog.suite, run.catalog.contract, run.sinks, new, run.run_time)
    loaded = lambda o: o.where(F.col("status") == "loaded").select("batch_id")
    removed = loaded(before).join(loaded(after), "batch_id", "left_anti").withColumn("change", F.lit("removed"))
    added = loaded(after).join(loaded(before), "batch_id", "left_anti").withColumn("change", F.lit("loaded"))
    rows = shape.conform(shape.coerce(feed), run.catalog.contract, keep=("batch_id",))
    sums = rows.groupBy("batch_id").agg(F.count("*").alias("n_rows"), F.sum("amount").cast("decimal(22,2)").alias("total_amount"))
    return sums.join(removed.unionByName(added), "batch_id").join(sent, "batch_id").select("batch_id", "source_system", "change", "n_rows", "total_amount")


def recall_source(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Gate the feed, then recall the source whose data proved wrong."""
    return recall(spark, feed_run(spark, root), source)
