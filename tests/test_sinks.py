import datetime as dt

from pyspark.sql import functions as F

from helpers import FEED_DDL, SUITE, clean_rows, with_row
from tollgate.operators import shape, validate
from tollgate.sinks import tables
from tollgate.sinks.history import HistoryStore


def _results(spark, rows):
    return validate.validate(shape.coerce(spark.createDataFrame(rows, FEED_DDL)), SUITE)


def test_saving_a_run_again_replaces_only_that_run(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "history"))
    t = dt.datetime(2026, 4, 1)
    store.save(_results(spark, clean_rows("a", 3)), "run-1", t, "sales_data", "s")
    store.save(_results(spark, clean_rows("b", 3)), "run-2", t, "sales_data", "s")
    bad = with_row(clean_rows("a", 3), 0, amount="-1")
    store.save(_results(spark, bad), "run-1", t, "sales_data", "s")
    h = store.load()
    assert h.where("run_id = 'run-2'").count() == 8
    run1 = {r["rule_id"]: r["success"] for r in h.where("run_id = 'run-1'").collect()}
    assert len(run1) == 8 and run1["r7"] is False


def test_run_tables_replace_their_own_part(spark, tmp_path):
    path = str(tmp_path / "archive")
    df = spark.createDataFrame([("success", 1), ("failed", 2)], "route string, n int")
    tables.write_run(df, path, "r1", extra_partitions=("route",))
    tables.write_run(df.withColumn("n", F.col("n") * 10), path, "r2", extra_partitions=("route",))
    tables.write_run(df.where("route = 'failed'").withColumn("n", F.lit(3)), path, "r1", extra_partitions=("route",))
    got = sorted((r[tables.PART], r["route"], r["n"]) for r in tables.read_runs(spark, path, keep_part=True).collect())
    # The replay of r1 replaced all of r1, including the route it no longer
    # writes; r2 is untouched.
    assert got == [("r1", "failed", 3), ("r2", "failed", 20), ("r2", "success", 10)]


def test_replay_that_writes_nothing_clears_the_run(spark, tmp_out):
    df = spark.createDataFrame([("a",), ("b",)], "transaction_id string")
    tables.write_run(df, f"{tmp_out}/t", "007")
    tables.write_run(df, f"{tmp_out}/t", "8")
    tables.write_run(df.limit(0), f"{tmp_out}/t", "8")
    rows = tables.read_runs(spark, f"{tmp_out}/t", keep_part=True).collect()
    assert sorted(map(tuple, rows)) == [("a", "007"), ("b", "007")]


def test_run_times_are_utc_whatever_the_clock_is_set_to(spark, monkeypatch):
    import datetime as dt
    import time

    from tollgate.operators.shape import stamp

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = stamp(spark.range(1), dt.datetime(2026, 3, 4, 10)).selectExpr("string(ingestion_timestamp) AS t").first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert row.t == "2026-03-04 10:00:00"
