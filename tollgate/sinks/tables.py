"""Run-partitioned Parquet tables.

Every sink of a run overwrites only its own partition: a replay of the same run
replaces exactly what that run wrote before and never touches another run's rows. Readers drop the partition
column unless they ask for it.
"""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

PART = "run_part"

#: What a partition folder's name may not hold: written as % and two digits, as
#: Spark does itself and undoes when it reads the folder.
_RESERVED = re.compile(r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]""")


def folder_name(run_id: str) -> str:
    """A run id as part of a folder's name."""
    return _RESERVED.sub(lambda c: f"%{ord(c[0]):02X}", run_id)


def file_system(spark: SparkSession, path: str):
    """(file system, path) as Hadoop objects."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def values_of(spark: SparkSession, path: str) -> list[str]:
    """The values that a table is partitioned by at its top, in order."""
    fs, p = file_system(spark, path)
    return sorted(f.getPath().getName().partition("=")[2] for f in fs.listStatus(p) if f.isDirectory())


class RunLog:
    """Runs that readers don't see, one empty file each: those that have begun and not
    ended, and those that another run replaced.

    A run's parts of all tables come into sight together, when its file goes:
    readers that are given the log leave out the parts of runs it still names. A run
    that is repeated drops out of sight until it ends again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._running: set[str] = set()
        self._replaces: dict[str, str] = {}

    @contextmanager
    def run(self, run_id: str):
        """Hide the run's parts until the block ends without an error. Blocks of one run
        may lie in one another; the outermost counts."""
        if run_id in self._running:
            yield
            return
        fs, marker = file_system(self.spark, f"{self.path}/{folder_name(run_id)}")
        fs.create(marker, True).close()
        self._running.add(run_id)
        try:
            yield
            fs.delete(marker, False)
        finally:
            self._running.discard(run_id)

    @contextmanager
    def in_place_of(self, old: str, new: str):
        """Let run ``new``, which the block writes, replace ``old``. Readers see the old
        one until the block ends: the file that hides the new one then hides the old. To the
        new run itself the old one is gone."""
        fs, marker = file_system(self.spark, f"{self.path}/{folder_name(new)}")
        fs.create(marker, True).close()
        self._running.add(new)
        self._replaces[new] = old
        try:
            yield
            _, hidden = file_system(self.spark, f"{self.path}/{folder_name(old)}")
            if not fs.rename(marker, hidden):
                raise OSError(f"could not replace run {old}")
        finally:
            self._running.discard(new)
            del self._replaces[new]

    def hidden(self, reader: str | None = None) -> list[str]:
        """Ids of the runs that are under way, were stopped or were replaced; for a run
        as ``reader`` also the one that it is about to replace."""
        fs, folder = file_system(self.spark, self.path)
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        names = [re.sub("%([0-9A-F]{2})", lambda c: chr(int(c[1], 16)), n) for n in names]
        return sorted({*names, *([self._replaces[reader]] if reader in self._replaces else [])})


def write_run(df: DataFrame, path: str, run_id: str, extra_partitions: tuple[str, ...] = ()) -> None:
    """Replace run ``run_id``'s part of the table at ``path`` with ``df``.

    A run's part is one folder, overwritten as a whole: a replay also drops
    what it no longer writes, and one that writes nothing leaves the part empty.
    A crash mid-write leaves only that run to replay.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*extra_partitions)
        .parquet(f"{path.rstrip('/')}/{PART}={folder_name(run_id)}")
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def read_runs(spark: SparkSession, path: str, schema=None, keep_part: bool = False,
              exclude_run: str | None = None, log: RunLog | None = None) -> DataFrame:
    """All runs' rows of the table at ``path``; empty when nothing is written.
    ``exclude_run`` leaves one run's part out, ``log`` those of the runs it hides
    (pruned at the folder level)."""
    try:
        df = spark.read.option("basePath", path).parquet(path)
        # Run ids are text, also those that look like numbers.
        kinds = T.StructType([T.StructField(f.name, T.StringType()) if f.name == PART else f for f in df.schema])
        df = spark.read.schema(kinds).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        # Nothing written yet (or only empty runs, which leave no files).
        if schema is None:
            raise
        df = spark.createDataFrame([], schema).withColumn(PART, F.lit(None).cast("string"))
    hidden = [*([] if exclude_run is None else [exclude_run]), *([] if log is None else log.hidden(exclude_run))]
    if hidden:
        df = df.where(~F.col(PART).isin(hidden))
    return df if keep_part else df.drop(PART)
