"""Near duplicates among documents: word-shingle sets whose Jaccard similarity
reaches a threshold, and the groups that such links form.

Candidates come from one-permutation MinHash: the hash range is cut into bins,
the smallest hash of each bin is kept, and empty bins borrow from a bin chosen
by a hash of their own until a filled one is met. Bins of very small sets that meet
none take the set's smallest value by a hash of their own. Bins are joined into bands;
documents that agree on a band share a bucket. Within a bucket, candidates form
a star around its smallest document, so a bucket of n documents gives n - 1 of
them. Links between members that the stars left apart are looked for in a second
pass, over buckets that still hold several groups. Every candidate is confirmed
on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.llm.shingles import mix, shingle_sets
from tollgate.llm.stored import stored

#: 32 bands of 4 bins miss a pair of similarity 0.75 about once in 200,000 times;
#: one of 3 and 4 shingles, which can fall into one bin, a few times in 100,000.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
_BIN_BITS = BINS.bit_length() - 1
#: Pairs of similarity 0.75 differ in 16 of 128 sketch bits on average, with a
#: standard deviation of 3.7; six deviations more are let through.
MOST_BITS_APART = 38
#: In sets of up to so many shingles one shingle can fill many bins, so their bits
#: vary more and rule no pair out.
FEW = 16
#: Members of one bucket that are compared with each other in one task.
BLOCK = 512


def _borrowing_order(tries: int = 64) -> np.ndarray:
    """For each bin, the bins it asks in turn when it is empty."""
    with np.errstate(over="ignore"):
        asks = mix(np.arange(BINS * tries, dtype=np.uint64) + np.uint64(0x51ED2701))
    return (asks % np.uint64(BINS)).astype(np.int64).reshape(BINS, tries)


_ASKS = _borrowing_order()
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - _BIN_BITS)
_SALTS = mix(np.arange(1, BINS + 1, dtype=np.uint64))


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation sketch of a sorted, non-empty set."""
    at = np.searchsorted(shingles, _EDGES)
    value = shingles[np.minimum(at, len(shingles) - 1)]
    filled = (value >> np.uint64(64 - _BIN_BITS)) == np.arange(BINS, dtype=np.uint64)
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    for k in range(_ASKS.shape[1]):
        if not len(empty):
            break
        asked = _ASKS[empty, k]
        source[empty] = asked
        empty = empty[~filled[asked]]
    out = value[source]
    if len(empty):
        with np.errstate(over="ignore"):
            out[empty] = shingles[mix(shingles ^ _SALTS[empty, None]).argmin(axis=1)]
    return out


_SKETCH = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print_a", pa.int64()), ("print_b", pa.int64()),
    ("bits_a", pa.int64()), ("bits_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("short_set", pa.binary()),
])


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = np.zeros(len(batch), np.int64)
        four = np.zeros((len(batch), 4), np.uint64)
        bands = np.zeros((len(batch), BANDS), np.uint64)
        short = []
        with np.errstate(over="ignore"):
            minima = np.zeros((len(batch), BINS), np.uint64)
            for i, s in enumerate(shingle_sets(batch["text"], width)):
                n[i] = len(s)
                short.append(np.unique(s >> np.uint64(48)).astype(np.uint16).tobytes())
                if len(s):
                    minima[i] = bin_minima(s)
                    four[i, 0] = s.sum(dtype=np.uint64)
                    four[i, 1] = mix(s).sum(dtype=np.uint64)
            bits = np.packbits((mix(minima ^ _SALTS) & np.uint64(1)).astype(np.uint8), axis=1)
            four[:, 2:] = bits.view(np.uint64)
            bands[:] = np.arange(1, BANDS + 1, dtype=np.uint64)
            for r in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + minima[:, r::ROWS])
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n), *(pa.array(np.ascontiguousarray(four[:, k]).view(np.int64)) for k in range(4)),
             lists, pa.array(short, pa.binary())],
            schema=_SKETCH,
        )


def _confirmed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(shingle_sets(batch["text_a"], width), shingle_sets(batch["text_b"], width)):
            common = np.count_nonzero(np.isin(a, b, assume_unique=True))
            keep.append(bool(common) and 100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that hold on the full sets."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.select("a", "b").join(one, "a").join(two, "b")
    return both.mapInArrow(lambda rows: _confirmed(rows, width, percent), "a long, b long")


def _alike(one: str, two: str):
    apart = F.bit_count(F.col(f"{one}.bits_a").bitwiseXOR(F.col(f"{two}.bits_a"))) + F.bit_count(
        F.col(f"{one}.bits_b").bitwiseXOR(F.col(f"{two}.bits_b"))
    )
    return (apart <= MOST_BITS_APART) | (F.least(f"{one}.n_shingles", f"{two}.n_shingles") <= FEW)


def _compared(members: dict[str, np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of one block, or of two, that may be linked though their groups differ."""
    if members["component"].min() == members["component"].max():
        return
    sets = [np.frombuffer(s, np.uint16) for s in members["short_set"]]
    sizes, held = members["n_shingles"], np.zeros(1 << 16, bool)
    one_block = members["own"].min() == members["own"].max()
    rows = range(len(sets)) if one_block else np.flatnonzero(members["own"] == members["own"].min())
    for i in rows:
        others = slice(i + 1, None) if one_block else slice(None)
        apart = sum(np.bitwise_count(members[c][others] ^ members[c][i]).astype(np.int64) for c in ("bits_a", "bits_b"))
        near = (apart <= MOST_BITS_APART) | (np.minimum(sizes[others], sizes[i]) <= FEW)
        near &= members["component"][others] != members["component"][i]
        near &= 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        if not one_block:
            near &= members["own"] != members["own"][i]
        at = np.flatnonzero(near) + (i + 1 if one_block else 0)
        if len(at):
            held[sets[i]] = True
            common = np.add.reduceat(held[np.concatenate([sets[j] for j in at])], np.cumsum([0, *(len(sets[j]) for j in at[:-1])]), dtype=np.int64)
            held[sets[i]] = False
            # Shingles that fall together in 16 bits: none of them may cost a link.
            common += np.maximum(sizes[at] - [len(sets[j]) for j in at], sizes[i] - len(sets[i]))
            for j in at[100 * common >= percent * (sizes[at] + sizes[i] - common)]:
                yield tuple(sorted((int(members["id"][i]), int(members["id"][j]))))


def _across(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the members of each run of rows with equal band, low and high."""
    left = None
    for batch in _then_none(batches):
        parts = [b for b in (left, batch) if b is not None and len(b)]
        if not parts:
            continue
        rows = parts[0] if len(parts) == 1 else pa.concat_batches(parts)
        key = np.stack([rows[c].to_numpy() for c in ("band", "low", "high")])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        bounds = [0, *cuts.tolist(), len(rows)]
        done = bounds if batch is None else bounds[:-1]
        found = []
        for a, b in zip(done[:-1], done[1:]):
            some = rows.slice(a, b - a)
            members = {c: some[c].to_numpy(zero_copy_only=False) for c in ("id", "component", "own", "n_shingles", "bits_a", "bits_b", "short_set")}
            found.extend(_compared(members, percent))
        left = None if batch is None else rows.slice(done[-1])
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _then_none(items: Iterator) -> Iterator:
    yield from items
    yield None


def _across_groups(rest: DataFrame, sets_of: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) within a bucket, but of different components, whose sets may
    reach the threshold. Buckets are cut into blocks, and each pair of blocks is
    compared in one place; only pairs that pass leave it."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rest = rest.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rest = rest.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "component")
    key = ["band", "low", "high"]
    rows = rest.join(sets_of, "id").repartition(*key).sortWithinPartitions(*key)
    return rows.mapInArrow(lambda b: _across(b, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``, which
    has doc_id and text.

    Two documents are linked when 100 * intersection >= ``percent`` *
    union of their shingle sets. component_id is the smallest doc_id reachable
    over links. Texts that are null, empty or without words are linked with
    nothing. Rows that share a doc_id are one node. A row without doc_id belongs
    to its copies' group, and has no component if it has none with an id. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, print_a long, print_b long, bits_a long, bits_b long, bands array<long>, short_set binary"
    sketches = stored(docs.mapInArrow(lambda rows: _sketches(rows, width), schema), "sketches")

    # Equal sets are one node from here on, whatever their number.
    prints = ["n_shingles", "print_a", "print_b"]
    sets = sketches.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("id"))
    sets = stored(sets.where("id is not null"), "sets")
    nodes = sets.join(sketches, [F.col("id") == F.col("doc_id"), *(sets[c] == sketches[c] for c in prints)]).select(
        "id", sets["n_shingles"], "bits_a", "bits_b", "bands"
    )
    nodes = stored(nodes, "nodes")
    short = nodes.select("id", "n_shingles", "bits_a", "bits_b")

    in_band = nodes.select("id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("id").alias("centre"), F.count("id").alias("n")).where("n > 1")
    members = stored(in_band.join(shared, "band"), "buckets")
    stars = members.where("id > centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    stars = (
        stars.join(short.alias("one"), F.col("a") == F.col("one.id"))
        .join(short.alias("two"), F.col("b") == F.col("two.id"))
        .where(_alike("one", "two"))
    )
    links = stored(_links(stored(stars.select("a", "b"), "stars"), docs, width, percent), "links")
    groups = connected_components(links, "a", "b")

    # Buckets that still hold several groups: compare members across groups.
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = stored(placed.select("band", "id", "n", "component"), "placed")
    mixed = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    rest = placed.join(mixed.where("least < most").select("band"), "band")
    sets_of = sketches.select(F.col("doc_id").alias("id"), "n_shingles", "bits_a", "bits_b", "short_set")
    across = stored(_across_groups(rest, sets_of, percent).distinct().join(links, ["a", "b"], "left_anti"), "across")
    links = links.union(stored(_links(across, docs, width, percent), "links"))
    groups = connected_components(links, "a", "b")

    named = sets.join(groups, "id", "left").select(*prints, F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.select("doc_id", *prints).join(named, prints, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def distinct_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` less the documents that repeat an earlier one of their group.

    Of rows that share the kept id, one stays. Documents without words, and those
    without id, all stay.
    """
    groups = near_duplicate_groups(docs, width, percent).where("doc_id is not null and n_shingles > 0")
    dropped = stored(groups.where("not kept").select("doc_id").distinct(), "dropped")
    twice = stored(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    rest = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    once = rest.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.join(twice, "doc_id", "left_anti").select(*docs.columns).union(once.select(*docs.columns))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat others nearly, and which one of each group stays."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
