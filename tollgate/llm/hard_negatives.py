"""Hard negatives: for an anchor and each of its nearest rows of the same label, the rows
of other labels that score nearly as high.

Scores are inner products with the anchor. Anchors are tied into trees by their
distances, like with like. A row's score at an anchor lies within edge length times the
row's own length of its score at the anchor's parent; so down a tree most rows are known
to miss what is looked for, and only the others are scored. Trees and blocks of rows are
of limited size, and each tree meets each block in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.llm.stored import stored

#: Steps to which components are rounded down, per unit.
STEPS = 256
#: Vectors of this length or more, in steps, take no part: their scores would not be
#: exact in double precision.
LONGEST = 1 << 26
#: Anchors in one tree, rows in one block, and rows whose bounds are kept at once.
TREE = 4096
BLOCK = 1 << 14
SLICE = 1024
#: Anchors by whose nearness the others are dealt to trees, at most.
PIVOTS = 256


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, parent, edge): the rows of ``x`` in an order in which each but the first
    follows its parent (a place in that order), by the shortest edges."""
    n, squares = len(x), (x**2).sum(axis=1)
    near, via = np.full(n, np.inf), np.zeros(n, np.int64)
    order, parent, edge = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    at = 0
    for k in range(n):
        order[k], parent[k], edge[k] = at, via[at] if k else -1, np.sqrt(max(near[at], 0.0)) if k else 0.0
        apart = squares + squares[at] - 2 * (x @ x[at])
        closer = apart < near
        near[closer], via[closer] = apart[closer], k
        near[at] = np.nan
        at = int(np.nanargmin(near)) if k + 1 < n else at
    return order, parent, edge


def _wanted_scores(tree: pa.Table, rows: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor's place, places in ``rows``, scores) of all rows that ``wanted`` picks by
    the least and the most that they can score."""
    anchors, parent, edge = _matrix(tree["vector"]), tree["parent"].to_numpy(), tree["edge"].to_numpy()
    sizes, lengths = np.sqrt((anchors**2).sum(axis=1)), np.sqrt((rows**2).sum(axis=1))
    least = np.empty((len(anchors), len(rows)))
    most = np.empty_like(least)
    for k, anchor in enumerate(anchors):
        # One more than the bound, which may be rounded.
        least[k], most[k] = -sizes[k] * lengths - 1, sizes[k] * lengths + 1
        if parent[k] >= 0:
            reach = edge[k] * lengths + 1
            np.maximum(least[k], least[parent[k]] - reach, out=least[k])
            np.minimum(most[k], most[parent[k]] + reach, out=most[k])
        at = np.flatnonzero(wanted(k, least[k], most[k]))
        scores = (rows if 2 * len(at) > len(rows) else rows[at]) @ anchor
        scores = scores[at] if len(scores) > len(at) else scores
        least[k, at] = most[k, at] = scores
        yield k, at, scores.astype(np.int64)


def _first(columns: dict[str, np.ndarray], by: tuple[str, ...], score: str, name: str, k: int) -> dict[str, np.ndarray]:
    """The ``k`` highest scores of each group, ties to the smaller ``name``."""
    order = np.lexsort([columns[name], -columns[score], *(columns[c] for c in by)])
    columns = {c: v[order] for c, v in columns.items()}
    new = np.append(True, np.any([columns[c][1:] != columns[c][:-1] for c in by], axis=0))[: len(order)]
    begin = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return {c: v[np.arange(len(order)) - begin < k] for c, v in columns.items()}


def _table(parts: list[dict[str, np.ndarray]], names: tuple[str, ...]) -> dict[str, np.ndarray]:
    return {c: np.concatenate([np.empty(0, np.int64), *(p[c] for p in parts)]) for c in names}


def _positives(rows: pa.Table, tree: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of the same label in one block, for each anchor of a tree."""
    names, found = ("anchor_id", "positive_id", "positive_score"), []
    if len(rows) and len(tree):
        tree = tree.sort_by("place")
        ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
        own, own_label = tree["vec_id"].to_numpy(), tree["label"].to_numpy()
        for a in range(0, len(x), SLICE):
            part = slice(a, a + SLICE)

            def wanted(i, least, most):
                like = (labels[part] == own_label[i]) & (ids[part] != own[i])
                if like.sum() > k:
                    like &= most >= np.partition(least[like], -k)[-k]
                return like

            some = [
                {"anchor_id": np.full(len(at), own[i]), "positive_id": ids[part][at], "positive_score": scores}
                for i, at, scores in _wanted_scores(tree, x[part], wanted)
            ]
            found.append(_first(_table(some, names), names[:1], names[2], names[1], k))
    return pa.table(_first(_table(found, names), names[:1], names[2], names[1], k))


def _negatives(rows: pa.Table, tree: pa.Table, k: int, percent: int) -> pa.Table:
    """The ``k`` best rows of other labels in one block that score from ``percent`` to
    100 percent of a positive, for each positive of each anchor of a tree."""
    names, found = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), []
    if len(rows) and len(tree):
        tree = tree.sort_by("place")
        ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
        own, own_label = tree["vec_id"].to_numpy(), tree["label"].to_numpy()
        # A range for each positive; none lies under a score below 0.
        ranges = [[(-(-percent * p["positive_score"] // 100), p["positive_score"], p["positive_id"]) for p in of if p["positive_score"] >= 0]
                  for of in tree["positives"].to_pylist()]
        for a in range(0, len(x), SLICE):
            part = slice(a, a + SLICE)

            def wanted(i, least, most):
                inside = np.zeros(len(least), bool)
                for low, high, _ in ranges[i]:
                    inside |= (most >= low) & (least <= high)
                return inside & (labels[part] != own_label[i]) & (ids[part] != own[i])

            some = []
            for i, at, scores in _wanted_scores(tree, x[part], wanted):
                for low, high, positive in ranges[i]:
                    fits = (scores >= low) & (scores <= high)
                    n = int(fits.sum())
                    if n:
                        some.append({
                            "anchor_id": np.full(n, own[i]), "positive_id": np.full(n, positive), "negative_id": ids[part][at[fits]],
                            "positive_score": np.full(n, high), "negative_score": scores[fits],
                        })
            found.append(_first(_table(some, names), names[:2], names[4], names[2], k))
    return pa.table(_first(_table(found, names), names[:2], names[4], names[2], k))


def _rounded(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector in whole steps) of the rows that take part, one for each id."""
    vector = F.transform("vector", lambda x: F.floor(x.cast("double") * STEPS))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    good = good.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x.cast("double"))
    once = good.where(square < float(LONGEST) ** 2).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return once.select("vec_id", "row.label", "row.vector")


def _trees(anchors: DataFrame, n: int) -> DataFrame:
    """The anchors with their tree (numbered from 0), place, parent and edge."""
    pivots = min(-(-n // TREE), PIVOTS)
    centres = _matrix(anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toArrow()["vector"])

    def dealt(batches):
        for b in batches:
            x = _matrix(b["vector"])
            cell = ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), *b.columns], names=["cell", *b.schema.names])

    columns = "vec_id long, label long, vector array<bigint>"
    cells = stored(anchors.mapInArrow(dealt, f"cell int, {columns}"), "cells")
    parts = cells.groupBy("cell").agg(F.ceil(F.count("vec_id") / TREE).cast("int").alias("parts"))
    parts = parts.withColumn("first", F.sum("parts").over(Window.orderBy("cell")) - F.col("parts"))
    number = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int")

    def tied(rows: pa.Table) -> pa.Table:
        order, parent, edge = spanning_tree(_matrix(rows["vector"]))
        places = {"place": np.arange(len(order)), "parent": parent, "edge": edge}
        rows = rows.take(pa.array(order))
        return pa.table({**{c: rows[c] for c in rows.column_names}, **{c: pa.array(v) for c, v in places.items()}})

    placed = cells.join(parts, "cell").select(number.alias("tree"), "vec_id", "label", "vector")
    return placed.groupBy("tree").applyInArrow(tied, f"tree int, {columns}, place long, parent long, edge double")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and vector; ``anchors`` has the vec_id of the rows to
    mine for. Components are rounded down to 1/STEPS, so scores are whole numbers. An
    anchor's positives are the ``positives`` other rows of its label with the highest
    scores, ties to the smaller vec_id. For each, the ``negatives`` highest rows of other
    labels follow that score at least ``percent`` percent of it and no more than it.

    Rows with a null id, label, vector or component, with a component that is not finite,
    or of LONGEST steps and more take no part. Of rows that share a vec_id the one with
    the smallest label and vector counts. Shorter vectors end in zeros. Anchors without
    positives, or positives without negatives, have no row.
    """
    rows = stored(_rounded(vectors), "rounded")
    n, size = rows.agg(F.count("vec_id"), F.max(F.size("vector"))).first()
    chosen = rows.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    asked = chosen.count()
    if not size or not asked:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))).alias("vector")
    trees = stored(_trees(chosen.select("vec_id", "label", filled), asked), "trees")
    n_trees, blocks = trees.agg(F.max("tree")).first()[0] + 1, -(-n // BLOCK)

    key = ["tree", "block"]
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    dealt = rows.select(block.alias("block"), "vec_id", "label", filled).withColumn("tree", every(n_trees))
    met = lambda tree, work, schema: dealt.groupBy(*key).cogroup(tree.withColumn("block", every(blocks)).groupBy(*key)).applyInArrow(work, schema)

    def best(found: DataFrame, by: list[str], name: str, score: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), name))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    like = met(trees, lambda r, t: _positives(r, t, positives), "anchor_id long, positive_id long, positive_score long")
    like = best(like, ["anchor_id"], "positive_id", "positive_score", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    unlike = met(
        stored(trees.join(like, "vec_id", "left").withColumn("positives", F.coalesce("positives", F.array())), "positives"),
        lambda r, t: _negatives(r, t, negatives, percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    return best(unlike, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"
    )
