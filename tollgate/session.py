"""Session settings the jobs rely on, and where they keep their outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job assumes: UTC wall-clock times and adaptive execution
    (runtime partition coalescing, skew-join splitting and broadcast of sides
    measured small at run time)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Stored times without a zone are UTC too, not a type of their own.
    spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "false")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Key checks join a run's keys against the whole warehouse key column; a
    # runtime Bloom filter built from the run's side prunes the warehouse scan
    # before its shuffle.
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", "true")
    # A table of many folders is listed by a few tasks for each core; by default each
    # folder gets a task of its own, which takes longer to start than to run.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    # Stateful streams (first sightings keeps every id) hold their state in
    # RocksDB, off the JVM heap, unless another store was chosen.
    key = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBackedStateStoreProvider" in (spark.conf.get(key, "") or "HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Checkpoints and the jobs' own tables go there, so they survive the loss of
    any executor. It is read from the session, never invented.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context
    has no checkpoint folder yet."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's sinks under the shared folder."""
    return f"{shared_dir(spark)}/tollgate/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df):
    """Reliable checkpoint into the shared folder, computed once.

    A checkpoint of an unpersisted frame evaluates it twice (once to count,
    once to write the files); persisting first lets the write read the
    cached blocks. The cache is dropped once the checkpoint files exist, so
    later stages read only the shared folder and survive executor loss.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = df.checkpoint(eager=True)
    finally:
        df.unpersist()
    return out


def run_together(*actions) -> list:
    """Run independent Spark actions (sink writes of one run) at the same
    time from driver threads; Spark schedules their jobs side by side. The
    first failure is raised after all have finished."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
    return [f.result() for f in futures]


class Rounds:
    """State of an iterative job, kept between rounds.

    Each round's state is persisted and materialised by the caller's
    convergence count (one job per round); every ``every``-th round it is
    also checkpointed to the shared folder, so lineage never grows beyond
    ``every`` rounds and a lost executor costs at most that many rounds.
    The previous round's cache is dropped once the new one is in place.
    """

    def __init__(self, every: int = 4):
        self.every = every
        self.done = 0
        self._cached = None

    def keep(self, df):
        from pyspark import StorageLevel

        self.done += 1
        if self.done % self.every == 0:
            out = checkpoint(df)
        else:
            out = df.persist(StorageLevel.MEMORY_AND_DISK)
        return out

    def settle(self, out) -> None:
        """Call after ``out`` was materialised: drop the previous round."""
        if self._cached is not None and self._cached is not out:
            self._cached.unpersist()
        self._cached = out if out.is_cached else None

    def close(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()
            self._cached = None
