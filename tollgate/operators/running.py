"""A suite judged on data that keeps growing, without reading earlier rows again.

Each part that arrives leaves two things behind: one row of sums and smallest values,
and how often it holds each id. The results so far follow from the sums. Whether an id
repeats across parts is found by looking its own ids up among the earlier ones. Ids are
stored in buckets, so earlier ones are read where they lie and never shuffled again.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.operators.validate import batch_metrics, rule_results, unexpected_name
from tollgate.rules import MIN_BETWEEN, NOT_NULL, UNIQUE, Suite
from tollgate.sinks import tables

#: Buckets of the stored ids. Those of one folder must agree on it.
BUCKETS = 32


class RunningResults:
    """What is kept of the parts so far, under ``path``. Parts are added in the order of
    their names; adding the last part again replaces it. Leaving the block takes the id
    tables out of the session's catalog; their files stay."""

    def __init__(self, spark: SparkSession, path: str, suite: Suite):
        self.spark, self.path, self.suite = spark, path.rstrip("/"), suite
        self.unique = list(dict.fromkeys(r.column for r in suite.of_kind(UNIQUE)))
        # Sums need no grouping by id: of a unique column they count the nulls.
        self.summed = Suite(suite.name, tuple(dataclasses.replace(r, kind=NOT_NULL) if r.kind == UNIQUE else r for r in suite.rules))
        self._tables: dict[str, str] = {}

    def __enter__(self) -> RunningResults:
        return self

    def __exit__(self, *_) -> None:
        for table in self._tables.values():
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._tables.clear()

    def _store(self, own: DataFrame, column: str, part: str) -> DataFrame:
        """Replace the part's ids in the column's table; the table."""
        if column not in self._tables:
            table = f"ids_{uuid.uuid4().hex}"
            columns = ", ".join(f"`{name}` {kind}" for name, kind in own.dtypes)
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}, {tables.PART} string) USING parquet PARTITIONED BY ({tables.PART}) "
                f"CLUSTERED BY (`{column}`) INTO {BUCKETS} BUCKETS LOCATION :path", args={"path": f"{self.path}/{column}"})
            if tables.exists(self.spark, f"{self.path}/{column}"):
                self.spark.catalog.recoverPartitions(table)
            self._tables[column] = table
        table = self._tables[column]
        self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({tables.PART} = :part) SELECT * FROM {{own}}",
                       args={"part": part}, own=own.repartition(BUCKETS, column))
        return self.spark.table(table)

    def repeats(self, typed: DataFrame, column: str, part: str) -> DataFrame:
        """Take in one part's ids. One row: how many more rows repeat an id since it arrived."""
        ids = self._store(typed.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n")), column, part)
        own, earlier = ids.where(F.col(tables.PART) == part), ids.where(F.col(tables.PART) != part)
        n, alone = F.col("n"), F.when(F.col("n") > 1, F.col("n")).otherwise(0)
        # Ids that came before: all the part's rows repeat, and an earlier one that was alone.
        again = (
            earlier.select(column, F.col("n").alias("before")).join(own.select(column, "n").hint("shuffle_hash"), column)
            .groupBy(column, "n").agg(F.sum("before").alias("before"))
            .agg(F.sum(n + F.when(F.col("before") == 1, 1).otherwise(0) - alone).alias("again"))
        )
        # One row on either side.
        return own.agg(F.sum(alone).alias("within")).join(again).select(
            (F.coalesce("within", F.lit(0)) + F.coalesce("again", F.lit(0))).alias("repeats"))

    def add(self, typed: DataFrame, part: str) -> None:
        """Take in one part's typed rows."""
        wide = batch_metrics(typed.withColumn("part", F.lit(part)), self.summed, "part")
        for c in self.unique:
            wide = wide.join(self.repeats(typed, c, part))
            wide = wide.withColumns({unexpected_name(r): F.col("repeats") for r in self.suite.of_kind(UNIQUE) if r.column == c}).drop("repeats")
        tables.write_run(wide, f"{self.path}/sums", part)

    def results(self) -> DataFrame:
        """After each part, one row per rule over all rows that had arrived by then."""
        sums = tables.read_runs(self.spark, f"{self.path}/sums")
        # One row per part.
        so_far = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
        least = {unexpected_name(r, "observed") for r in self.suite.of_kind(MIN_BETWEEN)}
        wide = sums.select("part", *[(F.min(c) if c in least else F.sum(c)).over(so_far).alias(c) for c in sums.columns if c != "part"])
        return rule_results(wide, self.suite, "part")
