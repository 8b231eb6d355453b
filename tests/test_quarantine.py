import os

from tollgate.plans import checks, feed_gate
from tollgate.schema import SALE_COLUMNS
from tollgate.sources.catalog import Catalog


def test_quarantine_keeps_violating_rows_as_delivered(spark, data_root):
    root = os.path.join(data_root, "odd")
    kept = feed_gate.quarantine_rows(spark, root, run_id="007").cache()
    assert {r["run_id"] for r in kept.select("run_id").distinct().collect()} == {"007"}
    same = kept.select("row_id", "batch_id", "failed_rules")
    want = checks.row_violations(spark, root)
    assert same.count() == want.count() > 0
    assert same.exceptAll(want).count() == 0
    columns = ["row_id", "batch_id", "source_system", "received_at", *SALE_COLUMNS]
    assert kept.select(*columns).exceptAll(Catalog(spark, root).feed().select(*columns)).count() == 0
