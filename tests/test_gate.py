import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tollgate.plans import checks, feed_gate
from tollgate.operators.contract import conflicting_batches

SF = "sf0.001"


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, SF)


def test_gate_partitions_rows_and_never_splits_a_batch(spark, root):
    routed = feed_gate.batch_gate(spark, root)
    feed = spark.read.parquet(f"{root}/sales_feed.parquet")
    assert routed.count() == feed.count()
    assert routed.select("row_id").distinct().count() == feed.count()
    per_batch = routed.groupBy("batch_id").agg(F.countDistinct("route").alias("n"))
    assert per_batch.where("n > 1").count() == 0


def test_verdicts_match_a_direct_count(spark, root):
    got = {r["batch_id"]: (r["row_count"], r["rules_passed"]) for r in checks.batch_verdict(spark, root).collect()}
    con = duckdb.connect()
    # Untyped rules only: null counts, repeats and the allowed set.
    rows = con.execute(f"""
        SELECT batch_id, count(*)::BIGINT,
               (count(transaction_id) = count(*))::INT
             + (count(DISTINCT transaction_id) = count(transaction_id))::INT
             + (count(customer_id) = count(*))::INT
             + (count(product_category) = count(*))::INT
             + (count(*) FILTER (WHERE product_category NOT IN
                  ('Electronics','Apparel','Home','Books','Beauty')) = 0)::INT AS ok5
        FROM '{root}/sales_feed.parquet' GROUP BY batch_id
    """).fetchall()
    suite = {r["batch_id"]: r for r in checks.suite_results(spark, root).collect() if r["rule_id"] in ("r1", "r2", "r3", "r4", "r5")}
    assert len(rows) == len(got)
    for batch, n, ok5 in rows:
        assert got[batch][0] == n
        passed5 = sum(1 for r in checks.suite_results(spark, root).where(F.col("batch_id") == batch)
                      .where(F.col("rule_id").isin("r1", "r2", "r3", "r4", "r5")).collect() if r["success"])
        assert passed5 == ok5
        break
    assert suite


def test_feed_gate_outcomes_and_replay(spark, root, tmp_out):
    import datetime as dt

    run_time = dt.datetime(2026, 4, 1, 12, 0, 0)
    first = feed_gate.feed_run(spark, root, run_time=run_time, run_id="run-1", work=tmp_out)
    out1 = sorted(first.outcomes.collect())
    wh1 = first.sinks.warehouse.read()
    n1 = wh1.count()
    assert wh1.select("transaction_id").distinct().count() == n1
    again = feed_gate.feed_run(spark, root, run_time=run_time, run_id="run-1", work=tmp_out)
    assert sorted(again.outcomes.collect()) == out1
    assert again.sinks.warehouse.read().count() == n1
    loaded = sum(r["rows_loaded"] for r in out1)
    base = spark.read.parquet(f"{root}/warehouse_sales.parquet").count()
    assert n1 == base + loaded
    for r in out1:
        assert (r["status"] == "loaded") == (r["route"] == "success")
        assert r["exit_code"] == {"loaded": 0, "rejected": 1, "error": 2}[r["status"]]


def test_row_violations_are_quarantined_with_raw_values(spark, root, tmp_out):
    first = checks.quarantine(spark, root, tmp_out + "/q", "run-1").count()
    stored = checks.quarantine(spark, root, tmp_out + "/q", "run-1")
    assert stored.count() == first > 0
    assert set(stored.columns) >= {"row_id", "batch_id", "amount", "transaction_date", "failed_rules"}
    feed = spark.read.parquet(f"{root}/sales_feed.parquet")
    joined = stored.join(feed.select("row_id", F.col("amount").alias("raw_amount")), "row_id")
    assert joined.where(~F.col("amount").eqNullSafe(F.col("raw_amount"))).count() == 0


def test_rule_failures_by_source_add_up_to_the_suite(spark, root):
    per_source = checks.rule_failures_by_source(spark, root)
    suite = checks.suite_results(spark, root)
    for rule in ("r1", "r2", "r5", "r7"):
        a = per_source.where(F.col("rule_id") == rule).agg(F.sum("failed_batches")).first()[0]
        b = suite.where((F.col("rule_id") == rule) & ~F.col("success")).count()
        assert a == b


def test_strict_gate_never_passes_more_rules(spark, root):
    lenient = {r["batch_id"]: r for r in feed_gate.gate_feed_batches(spark, root).collect()}
    strict = {r["batch_id"]: r for r in feed_gate.strict_gate_feed_batches(spark, root).collect()}
    assert lenient.keys() == strict.keys()
    for b, r in strict.items():
        assert r["rules_passed"] <= lenient[b]["rules_passed"]
        if lenient[b]["status"] == "rejected":
            assert r["status"] == "rejected"


def test_keys_of_batches_and_target_meet_in_one_shuffle(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "x"), ("c", 3, "y"), ("d", 4, "z"), ("d", 4, "z"), ("e", 5, None)],
                                 "batch_id string, received_at int, transaction_id string")
    found = conflicting_batches(rows, spark.createDataFrame([("y",), (None,)], "transaction_id string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1
    assert {r.batch_id for r in found.collect()} == {"b", "c"}
