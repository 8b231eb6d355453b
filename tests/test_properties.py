"""Suite results on random batches equal a direct evaluation in Python."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import FEED_DDL, SUITE
from tollgate.operators import shape, validate

ALLOWED = ["Electronics", "Apparel", "Home", "Books", "Beauty"]

# Made-up cell values, clean and defective, for random batches.
IDS = st.sampled_from(["T1", "T2", "T3", "007", "7", "t1", " T1", "", None])
CUSTOMERS = st.sampled_from(["CUST_1", "CUST_2", "", " ", "NULL", None])
CATEGORIES = st.sampled_from(ALLOWED + ["books", "Home ", "", "Beauté", None])
AMOUNTS = st.sampled_from(["12.50", "0.01", "0.005", "-1", "0", "NaN", "1e3", "abc", "$5", "", None])
DATES = st.sampled_from(["2026-03-01 10:00:00", "2026", "2026-02-30 00:00:00", "x", "", None])
ROW = st.tuples(st.sampled_from(["a", "b", "c"]), IDS, CUSTOMERS, CATEGORIES, AMOUNTS, DATES)


def _amount(text):
    try:
        return float(text) if text is not None and text.strip() not in ("", "$5", "abc") else None
    except ValueError:
        return None


def _date_ok(text):
    return text in ("2026-03-01 10:00:00", "2026")


def _expected(rows):
    out = {}
    for b in sorted({r[0] for r in rows}):
        rs = [r for r in rows if r[0] == b]
        ids = [r[1] for r in rs if r[1] is not None]
        counts = {i: ids.count(i) for i in ids}
        amounts = [a for a in (_amount(r[4]) for r in rs) if a is not None]
        finite = [a for a in amounts if not math.isnan(a)]
        low = min(finite) if finite else (math.nan if amounts else None)
        out[b] = {
            "r1": all(r[1] is not None for r in rs),
            "r2": all(c == 1 for c in counts.values()),
            "r3": all(r[2] is not None for r in rs),
            "r4": all(r[3] is not None for r in rs),
            "r5": all(r[3] is None or r[3] in ALLOWED for r in rs),
            "r6": all(_amount(r[4]) is not None for r in rs),
            "r7": low is not None and not math.isnan(low) and low >= 0.01,
            "r8": all(_date_ok(r[5]) for r in rs),
            "r2_count": sum(c for c in counts.values() if c > 1),
        }
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=30))
def test_suite_matches_direct_evaluation(spark, rows):
    t = dt.datetime(2026, 3, 1)
    data = [(i, b, "s", t, tid, cust, cat, amt, day) for i, (b, tid, cust, cat, amt, day) in enumerate(rows)]
    df = shape.coerce(spark.createDataFrame(data, FEED_DDL))
    got = {}
    for r in validate.validate(df, SUITE).collect():
        got.setdefault(r["batch_id"], {})[r["rule_id"]] = r["success"]
        if r["rule_id"] == "r2":
            got[r["batch_id"]]["r2_count"] = r["unexpected_count"]
    assert got == _expected(rows)
