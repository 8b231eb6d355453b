"""Text folding that Spark has no built-in for.

Unicode NFKC normalisation is not a Spark SQL function, so it runs as an
Arrow-batched pandas UDF. Callers apply it to distinct values after an
aggregation, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """NFKC, then white space trimmed at both ends, then case folded."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip().casefold()


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def folded(c: str | Column) -> Column:
    return _fold(F.col(c) if isinstance(c, str) else c)
