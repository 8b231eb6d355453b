"""Row-wise shaping: typing, batch labels, load time and the stored form.

All are projections (one ``select``), so Catalyst collapses them into the scan's
code-generated stage and prunes unused columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.contract import Contract
from tollgate.functions.typing import (
    to_decimal,
    to_double,
    to_timestamp_lenient,
    to_timestamp_strict,
)
from tollgate.schema import INGESTION_COLUMN, SALE_TYPES


def typed_column(name: str, spark_type: str, strict_format: str | None = None) -> Column:
    c = F.col(name)
    if spark_type == "string":
        return c.cast("string")
    if spark_type == "double":
        return to_double(c)
    if spark_type == "timestamp":
        if strict_format:
            return to_timestamp_strict(c, strict_format)
        return to_timestamp_lenient(c)
    return c.try_cast(spark_type)


def coerce(df: DataFrame, types: dict[str, str] | None = None,
           strict_formats: dict[str, str] | None = None) -> DataFrame:
    """Type columns by name; other columns pass through unchanged.

    Text stays text, untrimmed; amount becomes a double and the date a
    timestamp under the standard casts, with unparseable text as null. A named
    column the frame lacks raises, as a delivery missing a column must.
    """
    types = types or SALE_TYPES
    strict_formats = strict_formats or {}
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.withColumns(
        {c: typed_column(c, t, strict_formats.get(c)) for c, t in types.items()}
    )


def moment(at: dt.datetime) -> Column:
    """A timestamp literal; a time without zone is UTC, whatever zone the
    driver's clock is set to."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def tag_batches(df: DataFrame, run_time: dt.datetime, asset: str = "sales_data",
                batch_col: str = "batch_id") -> DataFrame:
    """Label rows with the data asset, their batch and the run's name and time."""
    rt = moment(run_time)
    return df.withColumns(
        {
            "asset": F.lit(asset),
            "batch_id": F.col(batch_col),
            "run_name": F.concat(F.date_format(rt, "yyyyMMdd-HHmmss"), F.lit("-sales-validation")),
            "run_time": rt,
        }
    )


def capture_time() -> dt.datetime:
    """The run's clock, read once on the driver so every task gets the same
    value (``current_timestamp`` would be re-read by each query)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def stamp(df: DataFrame, at: dt.datetime | None = None, column: str = INGESTION_COLUMN) -> DataFrame:
    """Add or overwrite the load time with one value for the whole run."""
    at = at or capture_time()
    return df.withColumn(column, moment(at))


def conform(df: DataFrame, contract: Contract, keep: tuple[str, ...] = (),
            include_defaults: bool = False) -> DataFrame:
    """Rows as the target stores them: contract column order and types, amounts
    rounded half away from zero to the declared scale (null when they do not
    fit). ``keep`` columns are carried in front for traceability."""
    cols = [F.col(k) for k in keep]
    for c in contract.columns:
        if c.has_default and not include_defaults:
            continue
        if c.data_type == "numeric":
            cols.append(to_decimal(c.name, c.precision, c.scale).alias(c.name))
        else:
            cols.append(F.col(c.name).cast(c.spark_type).alias(c.name))
    return df.select(*cols)
