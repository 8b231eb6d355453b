"""Distributed generator of clean and defective sales deliveries.

Rows come from ``spark.range`` and every value is derived from a hash of
(seed, row id, field), so the output does not depend on partitioning and the
same seed always gives the same rows. Clean rows follow the delivery format;
``inject_defects`` plants the four defects the suite must catch, once per
``period`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The approved product categories a clean row draws from.
CATEGORIES = ("Electronics", "Apparel", "Home", "Books", "Beauty")


def _h(seed: int, field: str, row: Column) -> Column:
    """A non-negative 32-bit number from (seed, field, row)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit(field)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def _uuid(seed: int, row: Column) -> Column:
    d = F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit("id")))
    return F.concat_ws(
        "-", F.substring(d, 1, 8), F.substring(d, 9, 4), F.substring(d, 13, 4),
        F.substring(d, 17, 4), F.substring(d, 21, 12),
    )


def generate_sales(spark: SparkSession, n: int, seed: int, as_of: dt.datetime,
                   batches: int = 1, partitions: int | None = None) -> DataFrame:
    """``n`` valid sale rows as delivered text, spread over ``batches``
    batches, dated 10 to 1440 minutes before ``as_of``, in shuffled order."""
    base = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    row = F.col("id")
    cats = F.array(*[F.lit(c) for c in CATEGORIES])
    cents = _h(seed, "amount", row) % F.lit(119501) + F.lit(500)
    minutes = _h(seed, "date", row) % F.lit(1431) + F.lit(10)
    when = F.lit(as_of).cast("timestamp") - F.make_interval(mins=minutes.cast("int"))
    df = base.select(
        row.alias("row_id"),
        F.format_string("b%05d", row % F.lit(batches)).alias("batch_id"),
        _uuid(seed, row).alias("transaction_id"),
        F.concat(F.lit("CUST_"), (_h(seed, "customer", row) % F.lit(9000) + F.lit(1000)).cast("string")).alias("customer_id"),
        F.element_at(cats, (_h(seed, "category", row) % F.lit(len(CATEGORIES)) + F.lit(1)).cast("int")).alias("product_category"),
        F.format_number(cents / F.lit(100.0), 2).alias("_fmt"),
        F.date_format(when, "yyyy-MM-dd HH:mm:ss").alias("transaction_date"),
        _h(seed, "order", row).alias("_shuffle"),
    )
    # format_number groups thousands with commas; deliveries do not.
    df = df.withColumn("amount", F.regexp_replace("_fmt", ",", ""))
    return df.sortWithinPartitions("_shuffle").select(
        "row_id", "batch_id", "transaction_id", "customer_id", "product_category", "amount", "transaction_date"
    )


def inject_defects(df: DataFrame, row_id: str = "row_id", period: int = 50) -> DataFrame:
    """Plant four defects in every ``period`` rows: a duplicated id (rows 0
    and 1 of the period share one), a missing customer (row 2), a negative
    amount (row 3) and an unknown category (row 4)."""
    k = F.pmod(F.col(row_id), F.lit(period))
    first_of_period = F.col(row_id) - k
    return df.withColumns(
        {
            "transaction_id": F.when(k == 1, F.concat(F.lit("dup-"), first_of_period.cast("string")))
            .when(k == 0, F.concat(F.lit("dup-"), first_of_period.cast("string")))
            .otherwise(F.col("transaction_id")),
            "customer_id": F.when(k == 2, F.lit(None).cast("string")).otherwise(F.col("customer_id")),
            "amount": F.when(k == 3, F.lit("-150.00")).otherwise(F.col("amount")),
            "product_category": F.when(k == 4, F.lit("Automotive")).otherwise(F.col("product_category")),
        }
    )
