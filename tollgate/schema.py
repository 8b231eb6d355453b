"""The sales data model: delivered columns, their types when validated, and
the all-text schema used to read deliveries without inference."""

from __future__ import annotations

from pyspark.sql import types as T

# The five sale columns of a delivery, in their usual order.
SALE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_category",
    "amount",
    "transaction_date",
)

# How each sale column is typed before the rules run.
SALE_TYPES = {
    "transaction_id": "string",
    "customer_id": "string",
    "product_category": "string",
    "amount": "double",
    "transaction_date": "timestamp",
}

# Load time column the warehouse adds to every row.
INGESTION_COLUMN = "ingestion_timestamp"

ASSET = "sales_data"
SUITE = "sales_data_suite"
STRICT_SUITE = "sales_data_strict"

# Every sale column read as text: deliveries are never type-inferred, so an
# id such as 007 keeps its zeros and a bad value cannot fail the read.
RAW_SALE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SALE_COLUMNS])

# A table-sourced feed: bookkeeping columns plus the untyped sale columns.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("source_system", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    + list(RAW_SALE_SCHEMA.fields)
)
