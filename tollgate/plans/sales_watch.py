"""Jobs that watch what a gate alone doesn't show: sales that never reached the
warehouse, and senders whose data changes without breaking a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import drift, shape, validate
from tollgate.operators.contract import refused_expr
from tollgate.plans import checks, feed_gate
from tollgate.sources.catalog import Catalog


def missing_sales(spark: SparkSession, root: str) -> DataFrame:
    """Delivered sales that are neither in the warehouse nor in a batch that the
    gate loads, with the outcome of the last batch that held them. ``held_back``
    marks those of which a sound row was delivered: only the rest of its batch
    kept it out. Rows without an id are no sale."""
    cat = Catalog(spark, root)
    rows = validate.with_failed_rules(shape.coerce(cat.feed()), cat.suite)
    sound = (F.size("failed_rules") == 0) & ~refused_expr(cat.contract)
    held = rows.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(sound).alias("sound"))
    batches = cat.feed().groupBy("batch_id").agg(F.min("received_at").alias("arrived")).join(
        feed_gate.decided_outcomes(cat).select("batch_id", "status", "reason"), "batch_id")
    sales = held.join(batches, "batch_id").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n").alias("n_rows"),
        F.max(F.struct("arrived", "batch_id", "status", "reason")).alias("last"),
        F.bool_or("sound").alias("held_back"),
        F.bool_or(F.col("status") == "loaded").alias("loaded"),
    )
    return sales.where(~F.col("loaded")).join(cat.warehouse().select("transaction_id"), "transaction_id", "left_anti").select(
        "transaction_id", "n_batches", "n_rows", F.col("last.batch_id").alias("last_batch"),
        F.col("last.status").alias("last_status"), F.col("last.reason").alias("last_reason"), "held_back")


def source_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per sending system, how far its categories and amounts depart from the
    warehouse's, from 0 (alike) to 1 (nothing in common)."""
    cat = Catalog(spark, root)
    feed = shape.coerce(cat.feed()).select("source_system", "product_category", "amount")
    stored = cat.warehouse().select("product_category", F.col("amount").cast("double").alias("amount"))
    categories = drift.share_distance(feed, stored, "source_system", "product_category")
    amounts = drift.step_distance(feed, stored, "source_system", "amount")
    return (
        feed.groupBy("source_system").agg(F.count(F.lit(1)).alias("n_rows"))
        .join(categories.withColumnRenamed("distance", "category_distance"), "source_system", "left")
        .join(amounts.withColumnRenamed("distance", "amount_distance"), "source_system", "left")
    )


# What missing_sales returns.
UNLOADED_SALES_SQL = f"""
WITH o AS ({feed_gate.FEED_OUTCOMES_SQL}),
t AS ({checks.TYPED_FEED_SQL}),
bad AS ({checks.ROWS_BREAKING_RULES_SQL}),
arrivals AS (SELECT batch_id, min(received_at) AS arrived FROM sales_feed GROUP BY batch_id),
r AS (
  SELECT t.transaction_id, t.batch_id, a.arrived, o.status, o.reason,
         bad.row_id IS NULL AND length(t.transaction_id) <= 100 AND length(t.customer_id) <= 100
           AND length(t.product_category) <= 50
           AND TRY_CAST(CAST(t.amount AS VARCHAR) AS DECIMAL(12, 2)) IS NOT NULL AS sound
  FROM t JOIN o ON o.batch_id = t.batch_id JOIN arrivals a ON a.batch_id = t.batch_id
  LEFT JOIN bad ON bad.row_id = t.row_id AND bad.batch_id = t.batch_id
  WHERE t.transaction_id IS NOT NULL
)
SELECT transaction_id, count(DISTINCT batch_id)::BIGINT AS n_batches, count(*)::BIGINT AS n_rows,
       last(batch_id ORDER BY arrived, batch_id) AS last_batch,
       last(status ORDER BY arrived, batch_id) AS last_status,
       last(reason ORDER BY arrived, batch_id) AS last_reason,
       coalesce(bool_or(sound), false) AS held_back
FROM r
WHERE transaction_id NOT IN (SELECT transaction_id FROM warehouse_sales WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id HAVING count(*) FILTER (WHERE status = 'loaded') = 0
"""

# What source_drift returns, comparing shares at every value of either side.
DISTANCE_FROM_WAREHOUSE_SQL = f"""
WITH t AS ({checks.TYPED_FEED_SQL}),
s AS (SELECT source_system, count(*)::BIGINT AS n_rows FROM t GROUP BY source_system),
values_seen AS (
  SELECT product_category AS c FROM t WHERE product_category IS NOT NULL
  UNION SELECT product_category FROM warehouse_sales WHERE product_category IS NOT NULL
),
tc AS (SELECT source_system, product_category AS c, count(*) AS n FROM t WHERE product_category IS NOT NULL GROUP BY ALL),
wc AS (SELECT product_category AS c, count(*) AS m FROM warehouse_sales WHERE product_category IS NOT NULL GROUP BY ALL),
cd AS (
  SELECT s.source_system,
         sum(abs(coalesce(tc.n, 0) / (SELECT sum(n) FROM tc x WHERE x.source_system = s.source_system)
                 - coalesce(wc.m, 0) / (SELECT sum(m) FROM wc))) / 2 AS category_distance
  FROM s CROSS JOIN values_seen v
  LEFT JOIN tc ON tc.source_system = s.source_system AND tc.c = v.c LEFT JOIN wc ON wc.c = v.c
  GROUP BY s.source_system
),
ta AS (SELECT source_system, amount AS x, count(*) AS n FROM t WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY ALL),
wa AS (SELECT amount::DOUBLE AS x, count(*) AS m FROM warehouse_sales WHERE amount IS NOT NULL GROUP BY ALL),
points AS (SELECT x FROM ta UNION SELECT x FROM wa),
shares AS (
  SELECT s.source_system,
         sum(coalesce(ta.n, 0)) OVER up / sum(ta.n) OVER whole AS share,
         sum(coalesce(wa.m, 0)) OVER up / sum(wa.m) OVER whole AS stored_share
  FROM s CROSS JOIN points p
  LEFT JOIN ta ON ta.source_system = s.source_system AND ta.x = p.x LEFT JOIN wa ON wa.x = p.x
  WINDOW up AS (PARTITION BY s.source_system ORDER BY p.x), whole AS (PARTITION BY s.source_system)
),
ad AS (SELECT source_system, max(abs(share - stored_share)) AS amount_distance FROM shares GROUP BY source_system)
SELECT s.source_system, s.n_rows, cd.category_distance, ad.amount_distance
FROM s LEFT JOIN cd USING (source_system) LEFT JOIN ad USING (source_system)
"""
