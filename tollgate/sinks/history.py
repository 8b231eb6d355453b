"""The result history: every validation result, pass or fail, kept for audit.

One row per run, batch and rule, in a Parquet table partitioned by run. Saving
a run again replaces only that run's partition; results imported from an
older store live in their own partition.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.operators.shape import moment
from tollgate.sinks import tables

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_time", T.TimestampType()),
        T.StructField("asset", T.StringType()),
        T.StructField("suite", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("rule_kind", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("unexpected_percent", T.DoubleType()),
        T.StructField("observed_value", T.DoubleType()),
    ]
)

IMPORTED = "imported"


@dataclass
class HistoryStore:
    spark: SparkSession
    path: str
    log: tables.RunLog | None = None

    def _shape(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields])

    def save(self, results: DataFrame, run_id: str, run_time: dt.datetime, asset: str, suite: str) -> None:
        """Store a run's rule results (one row per batch and rule)."""
        tagged = results.withColumns(
            {
                "run_id": F.lit(run_id),
                "run_time": moment(run_time),
                "asset": F.lit(asset),
                "suite": F.lit(suite),
            }
        )
        tables.write_run(self._shape(tagged), self.path, run_id)

    def import_results(self, flat: DataFrame, part: str = IMPORTED) -> None:
        """Bring in flattened results of an older store under their own part."""
        tables.write_run(self._shape(flat), self.path, part)

    def load(self) -> DataFrame:
        return tables.read_runs(self.spark, self.path, schema=HISTORY_SCHEMA, log=self.log)
