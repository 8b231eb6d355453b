import datetime as dt
import os
from decimal import Decimal

from helpers import CONTRACT
from oracle import assert_same

from tollgate.plans import versions

ROW = "transaction_id string, customer_id string, product_category string, amount decimal(12,2), transaction_date timestamp"
T = dt.datetime(2026, 3, 2)


def test_all_versions_of_the_feed(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    assert_same(versions.sale_versions(spark, root), root, versions.SALE_VERSIONS_SQL)


def test_runs_add_changes_only_and_can_be_repeated(spark, tmp_path):
    row = lambda i, category, amount="1.00": (i, "C", category, Decimal(amount), T)
    base = spark.createDataFrame([row("a", "Home"), row("b", "Home")], ROW)
    kept = versions.SaleVersions(str(tmp_path), base, CONTRACT)

    def delivered(*rows):
        return spark.createDataFrame([(*r, batch, T + dt.timedelta(hours=h)) for r, batch, h in rows], f"{ROW}, batch_id string, received_at timestamp")

    first = delivered((row("a", "Home"), "x", 1), (row("a", "Books"), "y", 2), (row("c", "Home"), "y", 2), (row("a", "Home"), "z", 2))
    second = delivered((row("a", "Home"), "p", 5), (row("b", "Home", "2.00"), "q", 6), (row("c", "home"), "q", 6))
    for run, rows in (("1", first), ("1", first), ("2", second), ("2", second)):
        kept.add(rows, run)
    h = lambda n: None if n is None else T + dt.timedelta(hours=n)
    got = sorted((r.transaction_id, r.version, r.product_category, str(r.amount), r.batch_id, r.valid_from, r.valid_to) for r in kept.read().collect())
    assert got == [
        ("a", 1, "Home", "1.00", None, None, h(2)), ("a", 2, "Books", "1.00", "y", h(2), h(2)), ("a", 3, "Home", "1.00", "z", h(2), None),
        ("b", 1, "Home", "1.00", None, None, h(6)), ("b", 2, "Home", "2.00", "q", h(6), None),
        ("c", 1, "Home", "1.00", "y", h(2), h(6)), ("c", 2, "home", "1.00", "q", h(6), None),
    ]
