import os

from oracle import assert_same
from tollgate.operators.running import RunningResults
from tollgate.plans import checks
from tollgate.rules import Suite, unique


def test_growing_feed_equals_the_whole_feed_up_to_each_day(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    assert_same(checks.growing_feed_results(spark, root), root, checks.GROWING_FEED_SQL)


def test_earlier_ids_stay_where_they_are_stored(spark, tmp_path):
    suite = Suite("ids", (unique("r1", "id"),))
    parts = {"1": ["a", "b", "b", None], "2": ["a", "c"], "3": ["a", "b", "c", "d"]}
    rows = {p: spark.createDataFrame([(i,) for i in ids], "id string") for p, ids in parts.items()}
    tables = spark.catalog.listTables()
    with RunningResults(spark, str(tmp_path), suite) as kept:
        kept.add(rows["1"], "1")
        kept.add(rows["3"], "2")  # made up, to be replaced
    # Opened again later, the last part is replaced and another follows.
    with RunningResults(spark, str(tmp_path), suite) as kept:
        kept.add(rows["2"], "2")
        kept.add(rows["3"], "3")
        found = kept.results().orderBy("part").select("part", "element_count", "missing_count", "unexpected_count").collect()
        plan = kept.repeats(rows["3"], "id", "3")._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found] == [("1", 4, 1, 2), ("2", 6, 1, 4), ("3", 10, 1, 8)]
    assert "ShuffledHashJoin" in plan and "hashpartitioning" not in plan
    assert spark.catalog.listTables() == tables
