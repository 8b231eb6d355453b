import datetime as dt
import math
import os

from pyspark.sql import functions as F

from helpers import FEED_DDL, SUITE, clean_rows, with_row
from tollgate.operators import profile
from tollgate.plans import profiles
from tollgate.sources.catalog import Catalog


def test_category_near_misses(spark):
    rows = clean_rows("b", 8)
    # Made-up category spellings: case, spaces, full-width letters, accents.
    for i, v in enumerate(["books", " Home", "ＨＯＭＥ", "Beauté", "Toys", "books", "", "APPAREL\t"]):
        rows = with_row(rows, i, product_category=v)
    feed = spark.createDataFrame(rows, FEED_DDL)
    got = {r["category_value"]: r for r in profile.category_near_misses(feed, SUITE.rule("r5")).collect()}
    assert got["books"]["matched_category"] == "Books" and got["books"]["occurrences"] == 2
    assert got[" Home"]["matched_category"] == "Home"
    assert got["ＨＯＭＥ"]["normalized"] == "home" and got["ＨＯＭＥ"]["near_miss"]
    assert got["APPAREL\t"]["matched_category"] == "Apparel"
    assert got["Beauté"]["matched_category"] is None and not got["Beauté"]["near_miss"]
    assert got["Toys"]["matched_category"] is None
    assert got[""]["normalized"] == "" and not got[""]["near_miss"]


def test_column_profile_untyped_parts_match_pandas(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = {(r["batch_id"], r["column_name"]): r for r in profiles.column_profile(spark, root).collect()}
    pdf = Catalog(spark, root).feed().toPandas()
    for b, g in pdf.groupby("batch_id"):
        for col in ["transaction_id", "customer_id", "product_category", "amount", "transaction_date"]:
            r = got[(b, col)]
            vals = g[col]
            nn = vals.dropna()
            assert r["n_rows"] == len(g)
            assert r["nulls"] == vals.isna().sum()
            assert r["distinct_values"] == nn.nunique()
            if len(nn):
                assert r["min_length"] == nn.str.len().min() and r["max_length"] == nn.str.len().max()


def test_approximations_within_stated_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    feed = Catalog(spark, root).feed()
    exact = {r["batch_id"]: r["n"] for r in feed.groupBy("batch_id").agg(F.countDistinct("customer_id").alias("n")).collect()}
    for r in profiles.approx_distinct_customers(spark, root).collect():
        assert abs(r["est_customers"] - exact[r["batch_id"]]) <= 0.1 * exact[r["batch_id"]]
    typed = feed.select("product_category", F.col("amount").try_cast("double").alias("a"))
    finite = typed.where(F.col("a").isNotNull() & ~F.isnan("a") & (F.abs("a") != float("inf"))).toPandas()
    for r in profiles.approx_amount_quantiles(spark, root).collect():
        cat = r["product_category"]
        vals = sorted(finite[finite["product_category"].isna()]["a"] if cat is None
                      else finite[finite["product_category"] == cat]["a"])
        assert len(vals) == r["n"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            want_rank = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * len(vals) + 1


def test_late_sales_counts(spark):
    at = dt.datetime(2026, 3, 4, 12, 0, 0)
    rows = clean_rows("b", 4, at=at)
    rows = with_row(rows, 0, transaction_date="2026-03-02 11:59:59")   # 48 h early: late
    rows = with_row(rows, 1, transaction_date="2026-03-04 12:00:01")   # after arrival: future
    rows = with_row(rows, 2, transaction_date="bad")                   # undated
    from tollgate.operators import shape

    typed = shape.coerce(spark.createDataFrame(rows, FEED_DDL))
    r = profile.late_sales(typed).first()
    assert (r["n_rows"], r["undated"], r["late"], r["future"]) == (4, 1, 1, 1)
    assert math.isclose(r["max_lag_hours"], 48 + 1 / 3600)


def test_column_profile_counts_each_columns_texts_on_their_own(spark):
    rows = [("a", "1", None, "x", "2.5", "2026-01-02 03:04:05"), ("a", "1", "", "yy", "NaN", "soon"), ("a", "2", None, "x", "10", None),
            (None, None, None, None, "much", "2026-01-02")]
    feed = spark.createDataFrame(rows, "batch_id string, transaction_id string, customer_id string, product_category string, amount string, transaction_date string")
    out = profile.column_profile(feed)
    # Rows with all five columns' texts and typed values would have to lie in one table.
    assert "Generate" not in out._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in out.collect()} == {
        ("a", "transaction_id", 3, 0, 0, 2, 1, 1, None, None),
        ("a", "customer_id", 3, 2, 2, 1, 0, 0, None, None),
        ("a", "product_category", 3, 0, 0, 2, 1, 2, None, None),
        ("a", "amount", 3, 0, 0, 3, 2, 3, "2.5", "10.0"),
        ("a", "transaction_date", 3, 1, 2, 2, 4, 19, "2026-01-02 03:04:05", "2026-01-02 03:04:05"),
        (None, "transaction_id", 1, 1, 1, 0, None, None, None, None),
        (None, "customer_id", 1, 1, 1, 0, None, None, None, None),
        (None, "product_category", 1, 1, 1, 0, None, None, None, None),
        (None, "amount", 1, 0, 1, 1, 4, 4, None, None),
        (None, "transaction_date", 1, 0, 0, 1, 10, 10, "2026-01-02 00:00:00", "2026-01-02 00:00:00"),
    }
