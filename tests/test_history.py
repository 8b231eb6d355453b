import os

import duckdb

from tollgate.operators import history
from tollgate.sources.catalog import Catalog


def test_flatten_and_index_match_direct_queries(spark, data_root):
    root = os.path.join(data_root, "odd")
    h = Catalog(spark, root).history()
    con = duckdb.connect()
    path = f"{root}/validation_runs.parquet"
    n_flat = con.execute(f"""
        WITH d AS (SELECT DISTINCT ON (run_id) * FROM '{path}')
        SELECT count(*) FROM (SELECT unnest(results) FROM d)
    """).fetchall()[0][0]
    assert history.flatten(h).count() == n_flat
    n_runs = con.execute(f"SELECT count(DISTINCT run_id) FROM '{path}'").fetchall()[0][0]
    idx = history.run_index(h).collect()
    assert len(idx) == n_runs
    assert [r["run_time"] for r in idx] == sorted((r["run_time"] for r in idx), reverse=True)
    matrix = {r["run_id"]: r for r in history.rule_matrix(h).collect()}
    for r in idx[:50]:
        fails = [k for k in ("r1", "r2", "r3", "r4", "r5", "r6", "r7", "r8") if matrix[r["run_id"]][k] is False]
        assert [f for f in r["failed_rules"] if f in fails] == fails
