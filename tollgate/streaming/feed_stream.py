"""Structured Streaming over the feed.

The feed arrives as files in a folder, in arrival order, each holding whole
batches. Three streaming jobs read it:

* the gate, run per micro-batch in ``foreachBatch``: batch verdicts need all
  of a batch's rows, which a micro-batch of whole files has. Keys of batches
  that reached the key check are kept in a ledger table, so a batch received
  earlier blocks a later one whether or not both arrived in the same trigger.
  Every sink is written by run id ``<query>-<epoch>``, so a trigger replayed
  after a crash replaces its own output and nothing else;
* hourly intake, a watermarked one-hour tumbling-window aggregation in
  update mode, rolled up per hour on read;
* first sightings, a stateful aggregation per transaction id that keeps all
  ids, written in update mode with the latest row per id winning on read.

Progress lives in each query's checkpoint folder, so a stopped query resumes
where it stopped, neither skipping nor repeating a file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.contract import Contract
from tollgate.functions.typing import is_finite, to_double, to_timestamp_lenient
from tollgate.plans.feed_gate import Sinks, run_feed_gate
from tollgate.rules import Suite
from tollgate.schema import FEED_SCHEMA
from tollgate.sinks import tables


def read_feed_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """The feed folder as a stream of Parquet files, oldest first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def run_available(query_df_writer, checkpoint: str):
    """Process everything available now, then stop; returns the finished query."""
    q = query_df_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_gate(spark: SparkSession, stream: DataFrame, suite: Suite, contract: Contract,
                sinks: Sinks, ledger: str, checkpoint: str, name: str = "feed-stream",
                run_time: dt.datetime | None = None):
    """Gate the stream trigger by trigger until no input is left."""

    def per_trigger(batch: DataFrame, epoch: int) -> None:
        run_id = f"{name}-{epoch:08d}"
        when = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        earlier = tables.read_runs(
            spark, ledger, schema="transaction_id string, batch_id string, received_at timestamp",
            exclude_run=run_id,
        ).select("transaction_id")
        out = run_feed_gate(spark, batch, suite, contract, sinks, run_id, when, earlier_keys=earlier)
        reached = out.where(
            (F.col("status") == "loaded") | (F.col("reason") == "key_conflict")
        ).select("batch_id")
        keys = (
            batch.where(F.col("transaction_id").isNotNull())
            .join(reached, "batch_id", "left_semi")
            .select("transaction_id", "batch_id", F.col("received_at").cast("timestamp"))
        )
        tables.write_run(keys, ledger, run_id)

    return run_available(stream.writeStream.foreachBatch(per_trigger), checkpoint)


def gate_outcomes(spark: SparkSession, sinks: Sinks) -> DataFrame:
    """Outcomes of every batch judged by the stream so far."""
    return tables.read_runs(spark, sinks.outcomes)


def hourly_intake_state(stream: DataFrame) -> DataFrame:
    """Per one-hour window of arrival and batch: rows, unparseable dates and
    finite money. State for an hour is dropped once the one-hour watermark
    passes it; written in update mode, so the last hour is never held back."""
    amount = to_double("amount")
    return (
        stream.withColumn("received_at", F.col("received_at").cast("timestamp"))
        .withWatermark("received_at", "1 hour")
        .groupBy(F.window("received_at", "1 hour"), "batch_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_if(to_timestamp_lenient("transaction_date").isNull()).cast("bigint").alias("bad_dates"),
            F.coalesce(F.sum(F.when(is_finite(amount), amount)), F.lit(0.0)).alias("amount_total"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "batch_id", "n_rows", "bad_dates", "amount_total",
        )
    )


def hourly_intake(per_batch: DataFrame) -> DataFrame:
    """Roll the per-(hour, batch) state up to one row per hour; a batch has a
    single arrival time, so counting its groups counts batches exactly."""
    return per_batch.groupBy("window_start", "window_end").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.sum("bad_dates").cast("bigint").alias("bad_dates"),
        F.sum("amount_total").alias("amount_total"),
    )


def first_sightings(stream: DataFrame) -> DataFrame:
    """Per non-null transaction id: its first row (smallest received_at, then
    row_id) and how often it was seen, kept in state for all ids."""
    return (
        stream.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct(F.col("received_at").cast("timestamp").alias("received_at"), "row_id", "batch_id")).alias("_first"),
            F.count(F.lit(1)).cast("bigint").alias("sightings"),
        )
        .select(
            "transaction_id",
            F.col("_first.row_id").alias("row_id"),
            F.col("_first.batch_id").alias("batch_id"),
            F.col("_first.received_at").alias("received_at"),
            "sightings",
        )
    )


def write_updates(df: DataFrame, path: str, checkpoint: str):
    """Write an update-mode aggregation: each trigger's changed rows go to
    their own epoch partition, replaced if the trigger is replayed."""

    def per_trigger(batch: DataFrame, epoch: int) -> None:
        tables.write_run(batch.withColumn("_epoch", F.lit(epoch)), path, f"epoch-{epoch:08d}")

    return run_available(df.writeStream.outputMode("update").foreachBatch(per_trigger), checkpoint)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest row per key across the epochs written by :func:`write_updates`."""
    df = tables.read_runs(spark, path)
    last = df.groupBy(*keys).agg(F.max(F.struct("_epoch", *columns)).alias("_l"))
    return last.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in columns])


# What a full replay of the first-sightings stream ends with.
FIRST_SIGHTINGS_SQL = """
SELECT transaction_id,
       first(row_id ORDER BY received_at, row_id) AS row_id,
       first(batch_id ORDER BY received_at, row_id) AS batch_id,
       min(received_at) AS received_at,
       count(*)::BIGINT AS sightings
FROM sales_feed WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""

# What a full replay of the hourly intake stream ends with.
HOURLY_INTAKE_SQL = r"""
WITH t AS (
  SELECT batch_id, received_at, transaction_date,
         TRY_CAST(regexp_replace(amount, '^(\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[dDfF](\s*)$', '\1\2')
                  AS DOUBLE) AS amount,
         CASE WHEN regexp_full_match(trim(transaction_date), '\d{4}')
                THEN TRY_CAST(trim(transaction_date) || '-01-01' AS TIMESTAMP)
              WHEN regexp_full_match(trim(transaction_date), '\d{4}-\d{1,2}')
                THEN TRY_CAST(trim(transaction_date) || '-01' AS TIMESTAMP)
              ELSE TRY_CAST(transaction_date AS TIMESTAMP) END AS typed_date
  FROM sales_feed
)
SELECT date_trunc('hour', received_at) AS window_start,
       date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS n_rows, count(DISTINCT batch_id)::BIGINT AS batches,
       count(*) FILTER (WHERE typed_date IS NULL)::BIGINT AS bad_dates,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount) AND NOT isinf(amount)), 0.0) AS amount_total
FROM t GROUP BY 1, 2
"""
