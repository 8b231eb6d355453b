import os
import unicodedata

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from tollgate.operators import gate, shape
from tollgate.plans import checks, corrections, feed_gate, profiles
from tollgate.schema import SALE_COLUMNS
from tollgate.sources.catalog import Catalog


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_hotspots(spark, root):
    assert_same(checks.failure_hotspots(spark, root), root, checks.FAILURE_HOTSPOTS_SQL)


def test_recall_leaves_what_the_feed_without_the_source_loads(spark, root, tmp_path):
    run = feed_gate.feed_run(spark, root, work=str(tmp_path))
    read = lambda: {r[0] for r in run.sinks.warehouse.keys().collect()}
    before = read()
    changes = corrections.recall(spark, run).collect()
    source, = {r.source_system for r in changes if r.change == "removed"}
    cat = Catalog(spark, root)
    others = shape.coerce(cat.feed().where(F.col("source_system") != source))
    outcomes = gate.feed_outcomes(others, cat.suite, cat.contract, cat.warehouse().select("transaction_id"))
    stay = others.join(outcomes.where("status = 'loaded'"), "batch_id", "left_semi").select("transaction_id")
    assert read() == {r[0] for r in stay.union(cat.warehouse().select("transaction_id")).collect()} != before
    assert all(r.source_system != source for r in changes if r.change == "loaded")


def test_repaired_batches(spark, root, tmp_path):
    got = {r.batch_id: r for r in corrections.repair_rejected_batches(spark, root).collect()}
    first = {r.batch_id: r for r in feed_gate.decided_outcomes(Catalog(spark, root)).collect()}
    assert set(got) == {b for b, r in first.items() if r.status == "rejected"}
    assert any(r.status == "loaded" for r in got.values())
    near = {(r.batch_id, r.category_value) for r in profiles.category_near_misses(spark, root).where("near_miss").collect()}
    matched = {}
    rows = Catalog(spark, root).feed().orderBy("row_id").collect()
    fold = {"electronics": "Electronics", "apparel": "Apparel", "home": "Home", "books": "Books", "beauty": "Beauty"}
    for r in rows:
        if r.batch_id in got:
            changed = (r.batch_id, r.product_category) in near
            values = [r[c] for c in SALE_COLUMNS]
            if changed:
                values[2] = fold[unicodedata.normalize("NFKC", values[2]).strip().casefold()]
            seen, counts = matched.setdefault(r.batch_id, (set(), [0, 0, 0]))
            counts[0] += 1
            counts[1] += changed
            counts[2] += tuple(values) in seen
            seen.add(tuple(values))
    assert {b: [r.row_count, r.recategorised, r.dropped] for b, r in got.items()} == {b: c for b, (_, c) in matched.items()}
    assert all((r.status == "rejected") == bool(r.failed_rules) for r in got.values())
    assert all(r.rows_loaded == (r.row_count - r.dropped if r.status == "loaded" else 0) for r in got.values())
