import math

import pytest

from helpers import FEED_DDL, SUITE, clean_rows, with_row
from tollgate.operators import shape, validate


def _results(spark, rows, suite=SUITE):
    df = shape.coerce(spark.createDataFrame(rows, FEED_DDL))
    res = validate.validate(df, suite).collect()
    return {(r["batch_id"], r["rule_id"]): r for r in res}


def _failed(res, batch="b"):
    return sorted(k[1] for k, r in res.items() if k[0] == batch and not r["success"])


def test_clean_batch_passes_all(spark):
    assert _failed(_results(spark, clean_rows("b", 10))) == []


@pytest.mark.parametrize(
    "change, failed",
    [
        (dict(customer_id=None), ["r3"]),
        (dict(customer_id=" "), []),
        (dict(customer_id="NULL"), []),
        (dict(customer_id=""), []),
        (dict(product_category="books"), ["r5"]),
        (dict(product_category="Home "), ["r5"]),
        (dict(product_category=None), ["r4"]),
        (dict(amount="0.01"), []),
        (dict(amount="0.005"), ["r7"]),
        (dict(amount="0"), ["r7"]),
        (dict(amount="abc"), ["r6"]),
        (dict(amount="$5"), ["r6"]),
        (dict(amount="1,200.00"), ["r6"]),
        (dict(amount="NaN"), []),
        (dict(amount="-150.00"), ["r7"]),
        (dict(transaction_date="2026-02-30 00:00:00"), ["r8"]),
        (dict(transaction_date="01/02/2026"), ["r8"]),
        (dict(transaction_date="20260102"), ["r8"]),
        (dict(transaction_date="2026"), []),
    ],
)
def test_single_defect(spark, change, failed):
    rows = with_row(clean_rows("b", 5), 2, **change)
    assert _failed(_results(spark, rows)) == failed


def test_unique_counts_every_row_and_ignores_nulls(spark):
    rows = clean_rows("b", 6)
    rows = with_row(rows, 1, transaction_id="X")
    rows = with_row(rows, 2, transaction_id="X")
    rows = with_row(rows, 3, transaction_id="X")
    rows = with_row(rows, 4, transaction_id="007")
    rows = with_row(rows, 5, transaction_id="7")
    res = _results(spark, rows)
    r2 = res[("b", "r2")]
    assert r2["unexpected_count"] == 3 and not r2["success"]
    assert math.isclose(r2["unexpected_percent"], 50.0)

    nulls = with_row(with_row(clean_rows("c", 4), 0, transaction_id=None), 1, transaction_id=None)
    res = _results(spark, nulls)
    assert _failed(res, "c") == ["r1"]
    assert res[("c", "r2")]["unexpected_count"] == 0
    assert math.isclose(res[("c", "r2")]["unexpected_percent"], 0.0)


def test_all_null_amounts_fail_not_null_and_minimum(spark):
    rows = [r[:7] + (None,) + r[8:] for r in clean_rows("b", 3)]
    res = _results(spark, rows)
    assert _failed(res) == ["r6", "r7"]
    assert res[("b", "r7")]["observed_value"] is None


def test_nan_only_is_minimum_and_fails(spark):
    rows = [r[:7] + ("NaN",) + r[8:] for r in clean_rows("b", 2)]
    res = _results(spark, rows)
    assert math.isnan(res[("b", "r7")]["observed_value"])
    assert not res[("b", "r7")]["success"]


def test_grouped_equals_each_batch_alone(spark):
    a = with_row(clean_rows("a", 5), 0, amount="-1")
    b = with_row(clean_rows("b", 7, start=100), 3, product_category="Toys")
    together = _results(spark, a + b)
    alone = {**_results(spark, a), **_results(spark, b)}
    assert together.keys() == alone.keys()
    for k in together:
        assert together[k].asDict() == alone[k].asDict()


def test_partitioning_does_not_change_results(spark):
    rows = with_row(clean_rows("a", 40), 5, transaction_id="Ta-6")
    df = shape.coerce(spark.createDataFrame(rows, FEED_DDL))
    one = sorted(validate.validate(df.coalesce(1), SUITE).collect())
    many = sorted(validate.validate(df.repartition(7), SUITE).collect())
    assert one == many


def test_null_in_value_set_is_refused():
    from tollgate.rules import in_set

    with pytest.raises(ValueError):
        in_set("x", "c", ["a", None])
