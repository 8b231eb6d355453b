import os

from tollgate.operators import duplicates
from tollgate.schema import SALE_COLUMNS
from tollgate.sources.catalog import Catalog


def test_redelivered_batches_match_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    feed = Catalog(spark, root).feed()
    got = {r["batch_id"]: r["original_batch"] for r in duplicates.redelivered_batches(feed, list(SALE_COLUMNS)).collect()}
    pdf = feed.toPandas()
    content = {}
    for b, g in pdf.groupby("batch_id"):
        key = tuple(sorted(tuple("\0" if v is None else v for v in row) for row in g[list(SALE_COLUMNS)].itertuples(index=False)))
        content[b] = (g["received_at"].min(), key)
    order = sorted(content, key=lambda b: (content[b][0], b))
    first, expect = {}, {}
    for b in order:
        k = content[b][1]
        if k in first:
            expect[b] = first[k]
        else:
            first[k] = b
    assert got == expect


def test_duplicate_rows_match_brute_force(spark, data_root):
    root = os.path.join(data_root, "odd")
    feed = Catalog(spark, root).feed()
    got = {r["batch_id"]: (r["groups"], r["duplicate_rows"]) for r in duplicates.duplicate_rows(feed, list(SALE_COLUMNS)).collect()}
    pdf = feed.toPandas().fillna("\0")
    c = pdf.groupby(["batch_id", *SALE_COLUMNS]).size()
    c = c[c > 1].reset_index(name="n")
    expect = {b: (len(g), int(g["n"].sum())) for b, g in c.groupby("batch_id")}
    assert got == expect
