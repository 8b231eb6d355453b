import datetime as dt
import os

from oracle import assert_same
from tollgate.plans import checks, feed_gate

RUN_TIME = dt.datetime(2026, 4, 1, 12, 0, 0)
STAMP = "TIMESTAMP '2026-04-01 12:00:00'"

# Conformed rows of batches that passed the suite and the contract.
_ELIGIBLE_ROWS = f"""
SELECT c.*, s.received_at FROM ({checks.STORED_FORM_SQL}) c
JOIN (SELECT row_id, received_at FROM sales_feed) s USING (row_id)
JOIN ({feed_gate.FEED_OUTCOMES_SQL}) o USING (batch_id)
WHERE o.status = 'loaded' OR o.reason = 'key_conflict'
"""


def test_warehouse_append_is_the_table_plus_loaded_batches(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    sql = f"""
    SELECT transaction_id, customer_id, product_category, amount, transaction_date, ingestion_timestamp
    FROM warehouse_sales
    UNION ALL
    SELECT c.transaction_id, c.customer_id, c.product_category, c.amount, c.transaction_date, {STAMP}
    FROM ({checks.STORED_FORM_SQL}) c JOIN ({feed_gate.FEED_OUTCOMES_SQL}) o USING (batch_id)
    WHERE o.status = 'loaded'
    """
    got = feed_gate.warehouse_append(spark, root, run_time=RUN_TIME)
    assert got.count() == got.select("transaction_id").distinct().count()
    assert_same(got, root, sql)


def test_tags_and_stamp_carry_one_run_time(spark, data_root):
    from pyspark.sql import functions as F

    root = os.path.join(data_root, "sf0.001")
    tagged = checks.tag_batches(spark, root, run_time=RUN_TIME)
    names = tagged.select("asset", "run_name", "run_time").distinct().collect()
    assert [tuple(r) for r in names] == [("sales_data", "20260401-120000-sales-validation", RUN_TIME)]
    assert tagged.count() == spark.read.parquet(os.path.join(root, "sales_feed.parquet")).count()
    stamped = checks.ingestion_stamp(spark, root, at=RUN_TIME).repartition(7)
    assert stamped.select(F.countDistinct("ingestion_timestamp")).first()[0] == 1
    assert stamped.first()["ingestion_timestamp"] == RUN_TIME
