"""A first rule suite for a table that has none, from the data it holds.

Most columns are ruled out by a few rows: two equal values show that a column isn't
unique, and too many different ones that it has no small set of values. Only columns that
a first part of the table leaves open are counted over all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.rules import Rule, in_set, min_between, not_null, unique

#: Rows of the first part.
FIRST = 20_000


def suggest_rules(df: DataFrame, max_values: int = 20) -> list[Rule]:
    """Rules of the four kinds that the whole table passes, column by column.

    Not-null and unique for any column; in-set for text with at most ``max_values``
    different values; a minimum for numbers, unless every value is NaN. A column
    without any value gets no rule. Text is compared exactly, and NaN equals NaN.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    names = {c: f"c{i}" for i, c in enumerate(kinds)}  # a column may have any name
    df = df.select(*[F.col(f"`{c.replace('`', '``')}`").alias(n) for c, n in names.items()])
    numbers = [c for c, t in kinds.items() if isinstance(t, T.NumericType)]
    whole = df.agg(
        F.count("*").alias("n"), *[F.count(n).alias(f"full_{n}") for n in names.values()],
        *[F.min(names[c]).cast("double").alias(f"min_{names[c]}") for c in numbers],
    ).first()
    first = df.limit(FIRST)
    kinds_seen = first.agg(
        *[F.count(n).alias(f"full_{n}") for n in names.values()], *[F.count_distinct(n).alias(f"many_{n}") for n in names.values()]
    ).first()

    def values(n: str) -> list[str] | None:
        """The column's values, if they are few."""
        if kinds_seen[f"many_{n}"] > max_values:
            return None
        found = df.where(F.col(n).isNotNull()).select(n).distinct().limit(max_values + 1).collect()
        return sorted(r[0] for r in found) if len(found) <= max_values else None

    rules = []
    for c, n in names.items():
        if not whole[f"full_{n}"]:
            continue
        add = lambda make, *a, **b: rules.append(make(f"r{len(rules) + 1}", c, *a, **b))
        if whole[f"full_{n}"] == whole["n"]:
            add(not_null)
        if kinds_seen[f"full_{n}"] == kinds_seen[f"many_{n}"]:
            if df.where(F.col(n).isNotNull()).groupBy(n).count().where("count > 1").isEmpty():
                add(unique)
        if isinstance(kinds[c], T.StringType) and (few := values(n)) is not None:
            add(in_set, few)
        if c in numbers and whole[f"min_{n}"] == whole[f"min_{n}"]:
            add(min_between, low=whole[f"min_{n}"])
    return rules
