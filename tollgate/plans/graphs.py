"""Jobs over the graph of batches that share transaction ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import session
from tollgate.operators import gate, graph, shape
from tollgate.plans import feed_gate
from tollgate.sources.catalog import Catalog


def conflict_components(spark: SparkSession, root: str) -> DataFrame:
    """Chains of overlapping deliveries: connected batches and their links."""
    session.ensure_checkpoint_dir(spark)
    return graph.conflict_components(Catalog(spark, root).feed())


def eligible_rows(cat: Catalog) -> DataFrame:
    """Rows of batches that pass the suite and the contract and share no id
    with the warehouse."""
    typed = shape.coerce(cat.feed())
    judged = gate.judged_metrics(typed, cat.suite, cat.contract)
    ok = gate.candidate_rows(typed, judged)
    clash = (
        ok.where(F.col("transaction_id").isNotNull())
        .join(cat.warehouse().select("transaction_id"), "transaction_id", "left_semi")
        .select("batch_id").distinct()
    )
    return ok.join(clash, "batch_id", "left_anti")


def sequential_load_order(spark: SparkSession, root: str) -> DataFrame:
    """Which valid batches would load if applied one by one in arrival order."""
    session.ensure_checkpoint_dir(spark)
    return graph.greedy_load_order(eligible_rows(Catalog(spark, root)))


# What conflict_components returns, by brute force over batch pairs (fine
# for checking small tables; the job itself never builds these pairs).
LINKED_BATCH_GROUPS_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT batch_id, transaction_id FROM sales_feed WHERE transaction_id IS NOT NULL
), e AS (
  SELECT DISTINCT a.batch_id AS x, b.batch_id AS y
  FROM p a JOIN p b ON a.transaction_id = b.transaction_id AND a.batch_id <> b.batch_id
), r(x, c) AS (
  SELECT x, x FROM e
  UNION
  SELECT e.x, r.c FROM r JOIN e ON r.x = e.y
), comp AS (
  SELECT x AS batch_id, min(c) AS component FROM r GROUP BY x
), deg AS (
  SELECT x AS batch_id, count(*) AS degree FROM e GROUP BY x
)
SELECT comp.batch_id, comp.component,
       (count(*) OVER (PARTITION BY comp.component))::BIGINT AS component_batches,
       deg.degree::BIGINT AS degree
FROM comp JOIN deg USING (batch_id)
"""


# What sequential_load_order returns, stated as the sequential process
# itself: eligible batches taken one by one in arrival order, each loading
# unless it shares an id with one loaded before it (fine for checking small
# tables; the job decides in rounds over id groups instead).
SEQUENTIAL_LOADS_SQL = f"""
WITH RECURSIVE v AS ({feed_gate.FEED_OUTCOMES_SQL}),
cand AS (SELECT batch_id FROM v WHERE status = 'loaded' OR reason = 'key_conflict'),
clash AS (
  SELECT DISTINCT s.batch_id FROM sales_feed s JOIN cand USING (batch_id)
  WHERE s.transaction_id IN (SELECT transaction_id FROM warehouse_sales)
),
elig AS (SELECT batch_id FROM cand WHERE batch_id NOT IN (SELECT batch_id FROM clash)),
ordered AS (
  SELECT e.batch_id, row_number() OVER (ORDER BY b.received_at, e.batch_id) AS k
  FROM elig e JOIN (SELECT batch_id, min(received_at) AS received_at FROM sales_feed GROUP BY batch_id) b
  USING (batch_id)
),
ids AS (
  SELECT o.batch_id, o.k,
         coalesce(list(DISTINCT s.transaction_id) FILTER (WHERE s.transaction_id IS NOT NULL), []) AS tids
  FROM ordered o JOIN sales_feed s USING (batch_id) GROUP BY o.batch_id, o.k
),
walk(k, batch_id, loaded, taken) AS (
  SELECT 0::BIGINT, NULL::VARCHAR, NULL::BOOLEAN, []::VARCHAR[]
  UNION ALL
  SELECT i.k, i.batch_id, NOT list_has_any(w.taken, i.tids),
         CASE WHEN list_has_any(w.taken, i.tids) THEN w.taken ELSE list_concat(w.taken, i.tids) END
  FROM walk w JOIN ids i ON i.k = w.k + 1
),
res AS (SELECT k, batch_id, loaded FROM walk WHERE k > 0),
blocker AS (
  SELECT b.batch_id, first(l.batch_id ORDER BY l.k) AS blocked_by
  FROM res b JOIN ids bi ON bi.batch_id = b.batch_id
  JOIN res l ON l.loaded JOIN ids li ON li.batch_id = l.batch_id
  WHERE NOT b.loaded AND list_has_any(bi.tids, li.tids)
  GROUP BY b.batch_id
)
SELECT r.batch_id, r.loaded, bl.blocked_by,
       CASE WHEN r.loaded THEN row_number() OVER (PARTITION BY r.loaded ORDER BY r.k) END AS load_seq
FROM res r LEFT JOIN blocker bl USING (batch_id)
"""
