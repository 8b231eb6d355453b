"""How far the values of one group of rows depart from a reference's.

Both distances work on counts per distinct value, so a value that fills most of a
group is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Ranges per factor e of size: each spans 2 % of a number's size.
RANGES = 50


def share_distance(rows: DataFrame, reference: DataFrame, by: str, value: str) -> DataFrame:
    """(by, distance): half the sum over all values of the difference between a
    value's share in the group and in ``reference``. Nulls are left out; groups
    without a value have no row, and without a reference the distance is null."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("n"))
    known = reference.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("m"))
    totals = counts.groupBy(by).agg(F.sum("n").alias("of_n"))
    # One row.
    whole = known.agg(F.sum("m").alias("of_m"))
    both = counts.join(known, value, "left").na.fill(0, ["m"]).join(totals, by).crossJoin(whole)
    apart = F.abs(F.col("n") / F.col("of_n") - F.col("m") / F.col("of_m"))
    # Values that only the reference has add their whole share.
    unmet = (F.max("of_m") - F.sum("m")) / F.max("of_m")
    return both.groupBy(by).agg(((F.sum(apart) + unmet) / 2).alias("distance"))


def _running(counts: DataFrame, by: list[str], value: str, n: str, into: str) -> DataFrame:
    """``counts`` with the sum of ``n`` up to and including each value. Sums run
    within ranges of values; those of whole ranges are few and added on top."""
    size = F.signum(value) * F.log1p(F.abs(value)) * RANGES
    counts = counts.withColumn("_range", F.rint(size))
    ranges = counts.groupBy(*by, "_range").agg(F.sum(n).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*by, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*by, "_range").orderBy(value)
    summed = counts.join(ranges, [*by, "_range"]).withColumn(into, F.col("_before") + F.sum(n).over(inside))
    return summed.drop("_range", "_before")


def step_distance(rows: DataFrame, reference: DataFrame, by: str, value: str) -> DataFrame:
    """(by, distance): the largest difference, over all numbers x, between the
    share of the group's values up to x and that of ``reference``. Nulls and NaN
    are left out, infinities count; groups without a value have no row, and
    without a reference the distance is null.

    Between two values of a group only the reference's share moves, and only
    upwards, so the largest difference lies at a value or just before one.
    """
    def counted(df: DataFrame, keys: list[str], n: str) -> DataFrame:
        return df.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(*keys).agg(F.count(F.lit(1)).alias(n))

    counts = counted(rows, [by, value], "n")
    known = counted(reference, [value], "m")
    points = counts.select(value, F.lit(0).cast("long").alias("m")).unionByName(known)
    points = _running(points.groupBy(value).agg(F.sum("m").alias("m")), [], value, "m", "upto_m")
    totals = counts.groupBy(by).agg(F.sum("n").alias("of_n"))
    # One row.
    whole = known.agg(F.sum("m").alias("of_m"))
    both = _running(counts, [by], value, "n", "upto_n").join(points, value).join(totals, by).crossJoin(whole)
    at = F.abs(F.col("upto_n") / F.col("of_n") - F.col("upto_m") / F.col("of_m"))
    before = F.abs((F.col("upto_n") - F.col("n")) / F.col("of_n") - (F.col("upto_m") - F.col("m")) / F.col("of_m"))
    return both.groupBy(by).agg(F.max(F.greatest(at, before)).alias("distance"))
