"""Every version of a sale, with the time it held.

Deliveries correct sales that came before. The warehouse's own rows are first versions;
each run adds those that its deliveries bring, as rows of its own part, and never touches
a stored file. When a version ended is told by the next one when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate import session
from tollgate.contract import Contract
from tollgate.operators import gate, shape
from tollgate.plans import checks, feed_gate
from tollgate.plans.weekly import by_week
from tollgate.sinks import tables
from tollgate.sources.catalog import Catalog


class SaleVersions:
    """Versions under ``path``, on top of a warehouse table that is read in place."""

    def __init__(self, path: str, base: DataFrame, contract: Contract):
        self.path, self.spark, self.contract = path, base.sparkSession, contract
        self.keys, self.values = contract.keys, [c.name for c in contract.supplied() if not c.is_key]
        self.columns = [*self.keys, "version", *self.values, "batch_id", "valid_from"]
        none = {"version": F.lit(1), "batch_id": F.lit(None).cast("string"), "valid_from": F.lit(None).cast("timestamp")}
        self.base = base.withColumns(none).select(*self.columns)

    def _stored(self, exclude_run: str | None = None) -> DataFrame:
        return self.base.unionByName(tables.read_runs(self.spark, self.path, schema=self.base.schema, exclude_run=exclude_run))

    def add(self, deliveries: DataFrame, run_id: str) -> None:
        """Add what ``deliveries`` (conformed rows with batch_id and received_at) change, in
        their order. A repeated run replaces what it added; runs come in order of time."""
        value = F.struct(*self.values)
        own = deliveries.select(*self.keys).distinct()
        last = self._stored(exclude_run=run_id).join(own, self.keys, "left_semi").groupBy(*self.keys).agg(
            F.max(F.struct("version", value.alias("value"))).alias("last"))
        rows = deliveries.join(last, self.keys, "left")
        # A key has one row per delivery that holds it.
        order = Window.partitionBy(*self.keys).orderBy("received_at", "batch_id")
        before = F.when(F.row_number().over(order) == 1, F.col("last.value")).otherwise(F.lag(value).over(order))
        changed = rows.withColumn("changed", ~value.eqNullSafe(before)).withColumn(
            "version", (F.coalesce("last.version", F.lit(0)) + F.count_if("changed").over(order)).cast("int"))
        new = changed.where("changed").withColumn("valid_from", F.col("received_at")).select(*self.columns)
        tables.write_run(new, self.path, run_id)

    def read(self) -> DataFrame:
        """All versions, each with the time at which the next one took its place."""
        after = F.lead("valid_from").over(Window.partitionBy(*self.keys).orderBy("version"))
        return self._stored().withColumn("valid_to", after)


def sale_versions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Apply each week's valid deliveries in a run of its own and read all versions."""
    cat = Catalog(spark, root)
    path = path or session.job_dir(spark, "sale-versions")
    versions = SaleVersions(f"{path}/versions", cat.warehouse(), cat.contract)
    for run_id, feed in by_week(cat.feed(), f"{path}/feed-by-week"):
        typed = shape.coerce(feed)
        valid = gate.candidate_rows(typed, gate.judged_metrics(typed, cat.suite, cat.contract))
        versions.add(shape.conform(valid, cat.contract, keep=("batch_id", "received_at")), run_id)
    return versions.read()


# What sale_versions returns: one row per change of a sale's values, over the warehouse's
# row and all valid deliveries in order of arrival.
SALE_VERSIONS_SQL = f"""
WITH d AS (
  SELECT transaction_id, customer_id, product_category, amount, transaction_date, NULL AS batch_id, NULL::TIMESTAMP AS arrived FROM warehouse_sales
  UNION ALL
  SELECT c.transaction_id, c.customer_id, c.product_category, c.amount, c.transaction_date, c.batch_id, b.arrived
  FROM ({checks.STORED_FORM_SQL}) c JOIN (SELECT batch_id, min(received_at) AS arrived FROM sales_feed GROUP BY batch_id) b USING (batch_id)
  JOIN ({feed_gate.FEED_OUTCOMES_SQL}) o USING (batch_id) WHERE o.status = 'loaded' OR o.reason = 'key_conflict'
),
p AS (
  SELECT *, lag(v) OVER w AS before, row_number() OVER w AS n
  FROM (SELECT *, row(customer_id, product_category, amount, transaction_date) AS v FROM d)
  WINDOW w AS (PARTITION BY transaction_id ORDER BY arrived NULLS FIRST, batch_id NULLS FIRST)
),
c AS (SELECT * FROM p WHERE n = 1 OR v IS DISTINCT FROM before)
SELECT transaction_id, (row_number() OVER w)::INT AS version, customer_id, product_category, amount, transaction_date, batch_id,
       arrived AS valid_from, lead(arrived) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY transaction_id ORDER BY n)
"""
