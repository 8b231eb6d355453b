import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollgate.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<float>, block int"


def all_scores(rows, anchors, percent=80):
    """Every anchor against every row."""
    good = {}
    for i, label, v, _ in rows:
        if None in (i, label, v) or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in v])
        good[i] = min(row, good.get(i, row))
    out = []
    for a in sorted({a for a in anchors if a in good}):
        label, own = good[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in good.items() if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and percent * -score <= 100 * -s[0] <= 100 * -score]
            out += [(a, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fits[:5])]
    return sorted(out)


def clustered(seed, n):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, 16))
    x = centres[rng.integers(12, size=n)] + 0.3 * rng.standard_normal((n, 16))
    x[: n // 5] = x[0]  # many equal rows
    return [(int(i), int(label), row, 0) for i, label, row in zip(rng.permutation(n), rng.integers(4, size=n), x.astype(np.float32).tolist())]


@pytest.mark.parametrize("tree, block", [(mining.TREE, mining.BLOCK), (20, 150)])
def test_equals_every_score(spark, monkeypatch, tree, block):
    monkeypatch.setattr(mining, "TREE", tree)
    monkeypatch.setattr(mining, "BLOCK", block)
    vectors = spark.createDataFrame(rows := clustered(1, 900), SCHEMA)
    got = mining.hard_negatives(vectors, vectors.where("vec_id % 9 = 0")).collect()
    assert sorted(map(tuple, got)) == all_scores(rows, range(0, 900, 9))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, 0, [1.0, 0.0], 0), (2, 0, [1.0, 0.5], 0), (3, 1, [0.9, 0.5], 0), (3, 1, [0.9, 0.5], 0), (4, 1, None, 0), (5, None, [1.0, 1.0], 0),
        (6, 1, [nan, 1.0], 0), (7, 1, [inf, 1.0], 0), (8, 1, [None, 1.0], 0), (9, 1, [0.95], 0), (10, 1, [], 0), (None, 1, [1.0, 0.0], 0),
        (11, 0, [-1.0, 0.0], 0), (12, 2, [0.0, 0.0], 0), (12, 3, [1.0, 0.0], 0),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, mining.hard_negatives(vectors, vectors).collect()))
    assert got == all_scores(rows, range(13)) and got
    assert mining.hard_negatives(vectors.limit(0), vectors).count() == 0
    assert mining.hard_negatives(vectors, vectors.where(F.lit(False))).count() == 0


def test_tree_has_the_shortest_edges():
    x = np.array([[0.0], [10.0], [1.0], [11.5], [3.0]])
    order, parent, edge = mining.spanning_tree(x)
    assert sorted(order.tolist()) == [0, 1, 2, 3, 4] and parent[0] == -1
    assert sorted(edge.tolist()) == pytest.approx([0, 1, 1.5, 2, 7])
    for k in range(1, 5):
        assert parent[k] < k and abs(x[order[k]] - x[order[parent[k]]])[0] == pytest.approx(edge[k])
