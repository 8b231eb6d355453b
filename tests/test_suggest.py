import os

import pandas as pd
from pyspark.sql import functions as F

from tollgate.operators.suggest import suggest_rules
from tollgate.operators.validate import validate
from tollgate.plans.checks import suggest_suite
from tollgate.rules import IN_SET, MIN_BETWEEN, NOT_NULL, UNIQUE, Suite


def test_odd_columns(spark):
    nan = float("nan")
    rows = [(1, "a", "x", nan, None, 2.0, "é"), (2, "A", None, nan, None, nan, "é"), (3, "a ", "y", nan, None, None, "z")]
    df = spark.createDataFrame(rows, "id long, `odd name.1` string, some string, nan double, nothing string, low double, two string")
    got = {(r.column, r.kind): (r.value_set, r.min_value) for r in suggest_rules(df, max_values=2)}
    assert got == {
        ("id", NOT_NULL): (None, None), ("id", UNIQUE): (None, None), ("id", MIN_BETWEEN): (None, 1.0),
        ("odd name.1", NOT_NULL): (None, None), ("odd name.1", UNIQUE): (None, None),
        ("some", UNIQUE): (None, None), ("some", IN_SET): (("x", "y"), None), ("nan", NOT_NULL): (None, None),
        ("low", UNIQUE): (None, None), ("low", MIN_BETWEEN): (None, 2.0), ("two", NOT_NULL): (None, None), ("two", IN_SET): (("z", "é"), None),
    }
    assert suggest_rules(df.limit(0)) == []


def test_suggested_rules_equal_a_plain_search_and_pass(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = {tuple(r)[:3]: (r.value_set, r.min_value) for r in suggest_suite(spark, root).collect()}
    want = {}
    for table in ("warehouse_sales", "customer", "supplier", "part", "orders", "lineitem"):
        for c, values in pd.read_parquet(f"{root}/{table}.parquet").items():
            full = values.dropna()
            want |= {(table, c, NOT_NULL): (None, None)} if len(full) == len(values) else {}
            want |= {(table, c, UNIQUE): (None, None)} if full.is_unique else {}
            if isinstance(full.iloc[0], str) and full.nunique() <= 20:
                want[table, c, IN_SET] = (sorted(full.unique()), None)
            elif not isinstance(full.iloc[0], str) and not hasattr(full.iloc[0], "year"):
                want[table, c, MIN_BETWEEN] = (None, float(full.min()))
    assert got == want
    df = spark.read.parquet(f"{root}/orders.parquet")
    suite = Suite("suggested", tuple(suggest_rules(df)))
    results = validate(df.withColumn("batch_id", F.lit(1)), suite).collect()
    assert len(results) == len(suite.rules) and all(r.success for r in results)
    twice = {(r.column, r.kind) for r in suggest_rules(df.union(df))}
    assert twice == {(r.column, r.kind) for r in suite.rules if r.kind != UNIQUE}
