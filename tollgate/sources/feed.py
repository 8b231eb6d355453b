"""Table source: batches of sale rows delivered through a table.

Rows carry their batch id, so one scan holds any number of batches and every
operator groups by the batch column instead of looping over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.schema import FEED_SCHEMA, SALE_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A named Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed with its sale columns as text, whatever the stored types: the
    declared all-text schema is applied by name, never inferred."""
    df = spark.read.parquet(path)
    missing = [c for c in SALE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"feed lacks sale columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])
