"""Sixteen batches derived from the orders table, each with one planted kind
of defect, run through the whole feed gate."""

import datetime as dt
import os

import pytest

from helpers import SUITE
from tollgate.contract import Contract, TargetColumn
from tollgate.plans.feed_gate import Sinks, run_feed_gate

CONTRACT = Contract((
    TargetColumn("transaction_id", 1, "varchar", max_length=100, nullable=False, is_key=True),
    TargetColumn("customer_id", 2, "varchar", max_length=100, nullable=False),
    TargetColumn("product_category", 3, "varchar", max_length=50, nullable=False),
    TargetColumn("amount", 4, "numeric", precision=12, scale=2, nullable=False),
    TargetColumn("transaction_date", 5, "timestamp", nullable=False),
    TargetColumn("ingestion_timestamp", 6, "timestamp", nullable=True, has_default=True),
))

# Batch b = o_orderkey % 16, position r = (o_orderkey / 16) % 25; each batch
# plants one kind of defect at a fixed position, b10 several at once.
PLANTED = """
WITH k AS (
  SELECT *, o_orderkey % 16 AS b, CAST(floor(o_orderkey / 16) AS BIGINT) % 25 AS r FROM orders
)
SELECT
  'b' || lpad(CAST(b AS STRING), 2, '0') AS batch_id,
  o_orderkey AS row_id,
  'orders' AS source_system,
  TIMESTAMP '2026-03-01 00:00:00' + make_interval(0, 0, 0, 0, CAST(b AS INT), 0, 0) AS received_at,
  CASE WHEN b = 2 AND r = 1 THEN NULL
       WHEN b IN (3, 10) AND r = 1 THEN 'T' || CAST(o_orderkey - 16 AS STRING)
       WHEN b = 13 AND r = 1 THEN 'T' || CAST(o_orderkey - 13 AS STRING)
       ELSE 'T' || CAST(o_orderkey AS STRING) END AS transaction_id,
  CASE WHEN b IN (4, 10) AND r = 2 THEN NULL
       WHEN b = 11 AND r = 2 THEN repeat('C', 101)
       ELSE 'CUST_' || CAST(o_custkey AS STRING) END AS customer_id,
  CASE WHEN b = 5 AND r = 3 THEN NULL
       WHEN b IN (6, 10) AND r = 3 THEN 'Automotive'
       WHEN b = 10 AND r = 4 THEN NULL
       ELSE CASE substr(o_orderpriority, 1, 1)
              WHEN '1' THEN 'Electronics' WHEN '2' THEN 'Apparel'
              WHEN '3' THEN 'Home' WHEN '4' THEN 'Books' ELSE 'Beauty' END
       END AS product_category,
  CASE WHEN b = 1 AND r = 4 THEN '0.01'
       WHEN b = 7 AND r = 4 THEN 'n/a'
       WHEN b IN (8, 10) AND r = 4 THEN '-150.00'
       WHEN b = 12 AND r = 4 THEN '10000000000.00'
       WHEN b = 14 AND r = 4 THEN '1.005'
       WHEN b = 15 AND r = 4 THEN '0.005'
       ELSE CAST(CAST(o_totalprice AS DECIMAL(12, 2)) AS STRING) END AS amount,
  CASE WHEN b = 9 AND r = 5 THEN 'not-a-date'
       ELSE CAST(o_orderdate AS STRING) END AS transaction_date
FROM k
"""

EXPECTED = {
    "b00": ("loaded", None, 8), "b01": ("loaded", None, 8), "b02": ("rejected", "rules", 7),
    "b03": ("rejected", "rules", 7), "b04": ("rejected", "rules", 7), "b05": ("rejected", "rules", 7),
    "b06": ("rejected", "rules", 7), "b07": ("rejected", "rules", 7), "b08": ("rejected", "rules", 7),
    "b09": ("rejected", "rules", 7), "b10": ("rejected", "rules", 3), "b11": ("error", "contract", 8),
    "b12": ("error", "contract", 8), "b13": ("error", "key_conflict", 8), "b14": ("loaded", None, 8),
    "b15": ("rejected", "rules", 7),
}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_planted_batches(spark, data_root, tmp_path, sf):
    spark.read.parquet(os.path.join(data_root, sf, "orders.parquet")).createOrReplaceTempView("orders")
    feed = spark.sql(PLANTED)
    sinks = Sinks.under(spark, str(tmp_path), CONTRACT)
    empty = spark.createDataFrame([], "transaction_id string, customer_id string, product_category string, "
                                      "amount decimal(12,2), transaction_date timestamp, ingestion_timestamp timestamp")
    sinks.warehouse.create(empty)
    out = run_feed_gate(spark, feed, SUITE, CONTRACT, sinks, "planted", dt.datetime(2026, 4, 1))
    got = {r["batch_id"]: (r["status"], r["reason"], r["rules_passed"]) for r in out.collect()}
    assert got == EXPECTED
    wh = sinks.warehouse.read()
    assert wh.count() == sum(r["rows_loaded"] for r in out.collect())
    # 1.005 is stored rounded half away from zero.
    assert wh.where("amount = 1.01").count() >= 1
