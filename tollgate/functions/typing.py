"""Column expressions that type delivered sale text.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation and never fails a job on a bad value: unparseable
text becomes null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact layout a strict transaction date must have: four-digit year, then
# two-digit month, day, hour, minute and second.
STRICT_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
_STRICT_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: str | Column) -> Column:
    """Standard cast of text to double; numbers, exponents, NaN and infinities
    parse, anything else (thousands separators, currency signs) is null."""
    return _col(c).try_cast("double")


def to_timestamp_lenient(c: str | Column) -> Column:
    """Standard cast of text to timestamp, lenient about partial forms."""
    return _col(c).try_cast("timestamp")


def to_timestamp_strict(c: str | Column, fmt: str = STRICT_DATE_FORMAT) -> Column:
    """Timestamp only when the text has exactly the layout ``fmt`` and is a
    real calendar date and time; null otherwise."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if fmt == STRICT_DATE_FORMAT:
        return F.when(c.rlike(_STRICT_DATE_SHAPE), parsed)
    return parsed


def to_decimal(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places as decimal(precision, scale);
    null for NaN, infinities and values that overflow after rounding."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def is_finite(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def char_length(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))
