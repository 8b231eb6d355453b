"""Approximate nearest neighbours by Euclidean distance.

Every vector falls into one bucket in each of several tables: its projections on a
few random Gaussian directions, cut into slots of equal width. A query visits
buckets in the order in which a neighbour of it is likely to lie there, until a
neighbour is missed in a table with a given chance only. All vectors of the
visited buckets are compared exactly, bucket by bucket in blocks of limited size,
and the results of the tables are merged.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.llm.stored import stored

TABLES = 3
#: Chance that a table's visited buckets hold a given neighbour.
SUCCESS = 0.75
#: Vectors that slot widths and the usual distance of a neighbour are taken from.
SAMPLE = 2000
#: Vectors, and queries, that meet in one group.
BLOCK = 8192
#: Slots on either side of the middle; the outermost hold all that lies beyond.
SIDE = 3


@dataclass
class Tables:
    """Directions (table, dimension, direction), slot width, offsets, and how far a
    neighbour usually is."""

    directions: np.ndarray
    centre: np.ndarray
    width: float
    reach: float

    def projected(self, vectors: np.ndarray) -> np.ndarray:
        """(table, vector, direction), in slots."""
        return (vectors - self.centre) @ self.directions / self.width

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """(table, vector)"""
        slots = np.clip(np.rint(self.projected(vectors)), -SIDE, SIDE).astype(np.int64) + SIDE
        return slots @ (2 * SIDE + 1) ** np.arange(slots.shape[-1])

    def visits(self, vectors: np.ndarray, success: float) -> np.ndarray:
        """(table, vector, bucket): whether to look there."""
        at, spread = self.projected(vectors), self.reach / self.width
        edges = np.array([-np.inf, *(np.arange(-SIDE, SIDE) + 0.5), np.inf])
        below = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))), otypes=[float])((edges - at[..., None]) / spread)
        in_slot = np.diff(below, axis=-1)
        grid = np.array([s[::-1] for s in itertools.product(range(2 * SIDE + 1), repeat=at.shape[-1])])
        chance = np.ones((*at.shape[:2], len(grid)))
        for k in range(at.shape[-1]):
            chance *= in_slot[:, :, k][:, :, grid[:, k]]
        order = np.argsort(-chance, axis=-1, kind="stable")
        sums = np.cumsum(np.take_along_axis(chance, order, -1), axis=-1)
        wanted = np.concatenate([np.ones((*sums.shape[:2], 1), bool), sums[..., :-1] < success], axis=-1)
        out = np.zeros_like(wanted)
        np.put_along_axis(out, order, wanted, -1)
        return out


def directions_for(rows: int) -> int:
    """Directions per table: so many that a bucket holds about BLOCK rows; none for
    collections that fit into one."""
    return math.ceil(math.log(max(rows / BLOCK, 1), 2 * SIDE + 1))


def fit_tables(sample: np.ndarray, directions: int, tables: int = TABLES, seed: int = 0) -> Tables:
    """Slots as wide as the projections' standard deviation. The reach is the
    distance to the tenth neighbour within ``sample``, above that in the whole. Without
    directions there is one table of one bucket."""
    tables = tables if directions else 1
    made = np.random.default_rng(seed).standard_normal((tables, sample.shape[1], directions))
    centre = sample.mean(axis=0)
    width = float(((sample - centre) @ made).std()) if directions else 1.0
    width = width or 1.0
    squares = (sample**2).sum(axis=1)
    apart = squares[:, None] + squares - 2 * sample @ sample.T
    tenth = np.sort(apart, axis=1)[:, min(10, len(sample) - 1)]
    return Tables(made, centre, width, float(np.sqrt(max(np.quantile(tenth, 0.9), 0.0))) or width)


def usable(vector: Column, size: int | None = None) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = finite & F.exists(vector, lambda x: x != 0)
    return F.coalesce(good if size is None else good & (F.size(vector) == size), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _closest(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest ids of ``rows`` for each query, ties to the smaller id. Rows
    that share an id take one place, at their smallest distance."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(rows) and len(queries):
        order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
        ids, x = rows["vec_id"].to_numpy()[order], _matrix(rows["vector"])[order]
        squares = (x**2).sum(axis=1)
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        names, q = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
        for a in range(0, len(q), 256):
            some = q[a : a + 256]
            near = squares - 2 * some @ x.T + (some**2).sum(axis=1)[:, None]
            near[names[a : a + 256][:, None] == ids] = np.inf
            by_id = near if len(first) == len(ids) else np.minimum.reduceat(near, first, axis=1)
            last = np.partition(by_id, min(k, len(first)) - 1, axis=1)[:, min(k, len(first)) - 1]
            # Rounding can swap near ties: all within it are measured exactly.
            slack = 1e-9 * (1 + squares.max() + (some**2).sum(axis=1))
            for i in range(len(some)):
                at = np.flatnonzero((near[i] <= last[i] + slack[i]) & np.isfinite(near[i]))
                exact = np.sqrt(((x[at] - some[i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], exact))
                best = best[np.sort(np.unique(ids[at][best], return_index=True)[1])[:k]]
                out["query_id"].append(np.full(len(best), names[a + i]))
                out["vec_id"].append(ids[at][best])
                out["score"].append(exact[best])
    types = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({c: np.concatenate(v).astype(types[c]) if v else np.empty(0, types[c]) for c, v in out.items()})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, success: float = SUCCESS, seed: int = 0) -> DataFrame:
    """query_id, rank, vec_id and score (distance) of the ``k`` nearest found.

    Both frames have vec_id and vector. Vectors that are not ``usable``, or of
    another size than the first ones, take no part, nor does a query's own id.
    Rows that share an id count as one vector, at their smallest distance. A query
    whose buckets hold fewer than ``k`` rows is compared with all.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    chosen = good.select("vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
    sample = good.join(F.broadcast(chosen.distinct()), "vec_id").select("vector").limit(SAMPLE).toArrow()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = np.array([len(v) for v in sample.to_pylist()])
    size = int(np.bincount(sizes).argmax())
    tables = fit_tables(_matrix(sample.filter(pa.array(sizes == size))), directions_for(good.count()), seed=seed)

    def hashed(batches):
        for b in batches:
            where = tables.buckets(_matrix(b["vector"]))
            for t in range(len(where)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(b), t, np.int32)), pa.array(where[t]), b["vec_id"], b["vector"]],
                    names=["table", "bucket", "vec_id", "vector"],
                )

    def visiting(batches):
        for b in batches:
            for a in range(0, len(b), 512):
                some = b.slice(a, 512)
                t, i, bucket = np.nonzero(tables.visits(_matrix(some["vector"]), success))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(t.astype(np.int32)), pa.array(bucket), *(some[c].take(pa.array(i)) for c in ("vec_id", "vector"))],
                    names=["table", "bucket", "vec_id", "vector"],
                )

    schema = "table int, bucket long, vec_id long, vector array<float>"
    typed = lambda df: df.where(usable(F.col("vector"), size) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<float>")
    )
    rows = stored(typed(vectors).mapInArrow(hashed, schema), "buckets")
    asked = stored(typed(queries).mapInArrow(visiting, schema), "visits")
    best = _nearest_in_buckets(rows, asked, k)
    if len(tables.directions[0, 0]):
        # Queries in empty surroundings.
        best = stored(best, "nearest")
        enough = best.groupBy("query_id").count().where(F.col("count") >= k)
        few = asked.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti").dropDuplicates(["vec_id", "vector"])
        few = stored(few.withColumns({"table": F.lit(0), "bucket": F.lit(0).cast("long")}), "few")
        if not few.isEmpty():
            everything = rows.where("table = 0").withColumn("bucket", F.lit(0).cast("long"))
            best = best.join(enough, "query_id", "left_semi").union(_nearest_in_buckets(everything, few, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _nearest_in_buckets(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the rows in each query's buckets, the ``k`` nearest at
    least. Buckets are split into blocks, queries likewise; each block meets each."""
    key = ["table", "bucket"]
    split = lambda df, name: df.groupBy(*key).agg(F.ceil(F.count("vec_id") / BLOCK).cast("int").alias(name))
    blocks = stored(split(rows, "blocks").join(split(asked, "asks"), key), "blocks")
    own = lambda name: F.pmod(F.xxhash64("vec_id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    rows = rows.join(blocks, key).withColumn("block", own("blocks")).withColumn("ask", every("asks"))
    asked = asked.join(blocks, key).withColumn("ask", own("asks")).withColumn("block", every("blocks"))
    group = [*key, "block", "ask"]
    rows, asked = (df.select(*group, "vec_id", "vector").groupBy(*group) for df in (rows, asked))
    found = rows.cogroup(asked).applyInArrow(lambda r, q: _closest(r, q, k), "query_id long, vec_id long, score double")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
