"""Intermediate tables in the cluster's shared folder.

A written table ends a job's lineage: a lost executor costs only the tasks it
was running. It also has a measured size, by which Spark decides whether a join
may broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tollgate.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
