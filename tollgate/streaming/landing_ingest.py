"""Incremental landing ingest: each run handles only files not handled yet.

A ledger table records every handled file and the keys of files that reached
the key check, one partition per run. A run takes the in-scope files missing
from the ledger, gates them with the earlier runs' keys counting as already
taken, writes its sinks and then its ledger part. Before the first sink it
notes its id, time and files. The next run first repeats a run that stopped
before its ledger part, with the noted id and files: every sink it wrote is
replaced, so nothing is loaded twice, and the union of all runs equals one full
run over all files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import session
from tollgate.contract import Contract
from tollgate.plans.feed_gate import Sinks
from tollgate.plans.landing_gate import BY, LEDGER_SCHEMA, run_landing_gate, waiting_files
from tollgate.rules import Suite
from tollgate.sinks import tables


#: A started run's files; its time as text in ISO form, UTC.
STARTED_SCHEMA = "file_name string, run_id string, run_time string"


def start_run(files: DataFrame, ledger: str, run_id: str, run_time: dt.datetime) -> None:
    """Note the files that a run is about to handle."""
    noted = files.select(BY, F.lit(run_id).alias("run_id"), F.lit(run_time.isoformat()).alias("run_time"))
    tables.write_run(noted, f"{ledger}-started", run_id)


def ingest_waiting(spark: SparkSession, files: DataFrame, lines: DataFrame, suite: Suite,
                   contract: Contract, sinks: Sinks, ledger: str, run_id: str,
                   run_time: dt.datetime) -> DataFrame:
    """Finish a run that stopped earlier, if there is one, then handle the files
    still waiting as run ``run_id`` and record them. Returns the outcomes of
    both (no rows when nothing waits)."""

    def handle(todo: DataFrame, run_id: str, run_time: dt.datetime) -> DataFrame:
        earlier = tables.read_runs(spark, ledger, schema=LEDGER_SCHEMA, exclude_run=run_id) \
            .where(F.col("transaction_id").isNotNull()).select("transaction_id")
        todo_lines = lines.join(todo.select(BY), BY, "left_semi")
        return run_landing_gate(spark, todo, todo_lines, suite, contract, sinks, run_id, run_time,
                                earlier_keys=earlier, ledger=ledger)

    started = tables.read_runs(spark, f"{ledger}-started", schema=STARTED_SCHEMA)
    stopped = started.join(waiting_files(spark, files, ledger).select(BY), BY, "left_semi")
    finished = None
    # Runs follow each other, so at most the last one has stopped midway.
    for run in stopped.select("run_time", "run_id").distinct().orderBy("run_time", "run_id").collect():
        own = started.where(F.col("run_id") == run["run_id"]).select(BY)
        todo = session.checkpoint(files.join(own, BY, "left_semi"))
        done = handle(todo, run["run_id"], dt.datetime.fromisoformat(run["run_time"]))
        finished = done if finished is None else finished.unionByName(done)
    todo = session.checkpoint(waiting_files(spark, files, ledger))
    start_run(todo, ledger, run_id, run_time)
    outcomes = handle(todo, run_id, run_time)
    return outcomes if finished is None else finished.unionByName(outcomes)


def stream_landing_folder(spark: SparkSession, folder: str, suite: Suite, contract: Contract,
                          sinks: Sinks, ledger: str, checkpoint: str, files_per_trigger: int = 50,
                          name: str = "landing-stream"):
    """Gate new CSV files of a landing folder as a file stream, until none is
    left, one run per trigger.

    The stream discovers files: its checkpoint is the durable record of which
    files were taken, so a restart neither repeats nor skips one. Each
    trigger's files (a list bounded by ``files_per_trigger``) are then read
    with exact line numbers and gated as one run; the ledger carries earlier
    triggers' keys into later key checks. A file stream sees neither zero-byte
    files (they have no lines) nor names starting with an underscore or a
    dot; the batch gate over the folder reports those.
    """
    from tollgate.sources.files import decoded_file_name, read_lines
    from tollgate.sources.landing import LANDING_FOLDER

    stream = (
        spark.readStream.format("text")
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(folder)
        .select(
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
            decoded_file_name().alias(BY),
            F.col("_metadata.file_size").alias("byte_size"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
        )
    )

    def per_trigger(batch: DataFrame, epoch: int) -> None:
        run_id = f"{name}-{epoch:08d}"
        run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        found = batch.dropDuplicates(["path"]).collect()
        files = spark.createDataFrame(
            [(r[BY], LANDING_FOLDER, None, r["delivered_at"], r["byte_size"]) for r in found],
            "file_name string, folder string, sender string, delivered_at timestamp, byte_size bigint",
        )
        lines = read_lines(spark, [r["path"] for r in found])
        earlier = tables.read_runs(spark, ledger, schema=LEDGER_SCHEMA, exclude_run=run_id) \
            .where(F.col("transaction_id").isNotNull()).select("transaction_id")
        run_landing_gate(spark, files, lines, suite, contract, sinks, run_id, run_time,
                         earlier_keys=earlier, ledger=ledger)

    q = (
        stream.writeStream.foreachBatch(per_trigger)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
