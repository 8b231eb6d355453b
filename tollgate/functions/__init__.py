"""Column-level building blocks: typing, CSV line parsing and text folding."""
from tollgate.functions.typing import (
    STRICT_DATE_FORMAT,
    char_length,
    is_finite,
    to_decimal,
    to_double,
    to_timestamp_lenient,
    to_timestamp_strict,
)

__all__ = [
    "STRICT_DATE_FORMAT",
    "char_length",
    "is_finite",
    "to_decimal",
    "to_double",
    "to_timestamp_lenient",
    "to_timestamp_strict",
]
