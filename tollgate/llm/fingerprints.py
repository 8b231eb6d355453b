"""Near duplicates by 64-bit fingerprints of texts.

A fingerprint bit is the majority of that bit among the hashes of a text's shingles, so
texts with much in common differ in few bits. To find all pairs within MOST_APART bits,
the bits are cut into parts; two such fingerprints are close in one part at least. Each
part has anchors, the words of a covering code: every value lies at an anchor or one bit
off, at its home. A fingerprint is sent to all anchors that can be the home of a value
close to its own, and is compared there with those at home.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.llm.stored import stored

SEED = 42
MOST_APART = 4
#: Up to so many different fingerprints the bits are cut into three parts, above that
#: into two: more copies of each, but far fewer comparisons. The result is the same.
THREE_PARTS = 30_000_000
#: Fingerprints that are compared with one another in one place.
BLOCK = 1 << 20
#: Pairs that are compared at once. Anchors with more are worked through one by one.
PAIRS = 1 << 20
#: Links for each member of an anchor; where there are more, only enough to connect them.
LINKS = 4
#: Shingle hashes whose bits are counted at once.
_AT_ONCE = 1 << 14


def fingerprint(text: bytes, width: int = 4) -> int:
    """The fingerprint of a text's shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(itertools.accumulate(map(len, words), lambda a, n: a + n + 1))
    hashed = xxhash.xxh64_intdigest
    if len(words) <= width:
        return hashed(line, SEED)
    begins = itertools.chain([0], (e + 1 for e in ends))
    hashes = np.fromiter((hashed(line[a:b], SEED) for a, b in zip(begins, ends[width - 1 :])), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _AT_ONCE):
        some = hashes[k : k + _AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t.as_py() or b"", width) for t in batch["text"].cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], names=["doc_id", "print"]
        )


def _home(values: np.ndarray, bits: int) -> np.ndarray:
    """The anchor of each value: its lowest 15 (or 31) bits moved to the next word of a
    Hamming code, where the numbers of all bits that are set cancel out; the rest as is."""
    coded = 31 if bits > 31 else 15
    off = np.zeros(len(values), np.uint64)
    for k in range(coded):
        off ^= ((values >> np.uint64(k)) & np.uint64(1)) * np.uint64(k + 1)
    return values ^ np.where(off > 0, np.uint64(1) << (np.maximum(off, np.uint64(1)) - np.uint64(1)), np.uint64(0))


def _anchored(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint at every anchor where one may be at home that is near it."""
    cuts = [64 * k // parts for k in range(parts + 1)]
    near = MOST_APART // parts
    for whole in batches:
        for a in range(0, len(whole), 2048):
            batch = whole.slice(a, 2048)
            prints = batch["print"].to_numpy().view(np.uint64)
            for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
                bits = high - low
                value = (prints >> np.uint64(low)) & np.uint64((1 << bits) - 1)
                flips = [sum(1 << b for b in at) for n in range(near + 1) for at in itertools.combinations(range(bits), n)]
                homes = np.stack([_home(value ^ np.uint64(f), bits) for f in flips], axis=1)
                own = homes[:, 0].copy()
                homes.sort(axis=1)
                new = np.insert(homes[:, 1:] != homes[:, :-1], 0, True, axis=1)
                row, at = np.nonzero(new)
                anchor = homes[row, at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(((anchor << np.uint64(2)) | np.uint64(part)).view(np.int64)), pa.array(anchor == own[row]),
                     batch["print"].take(pa.array(row))],
                    names=["anchor", "home", "print"],
                )


def _forest(prints: np.ndarray, home: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what all pairs within reach would connect, one for each member
    but the first of a group. Members that are found drop out of further comparisons."""
    left = np.arange(len(prints))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= MOST_APART
            if not home[at]:
                near &= home[left]
            found = left[near]
            if len(found):
                left = left[~near]
                queue.extend(found.tolist())
                yield from ((at, f) for f in found.tolist())


def _links(prints: np.ndarray, home: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Links, as rows of two places, within groups of members that lie side by side."""
    of = np.repeat(np.arange(len(begins)), sizes)
    pairs = np.add.reduceat(home, begins, dtype=np.int64) * sizes
    few = np.where(pairs > PAIRS, 0, sizes)
    # Every member at home with every member of its group.
    one = np.flatnonzero(home & (few[of] > 1))
    ends = np.cumsum(few[of[one]])
    found, at = [np.empty((0, 2), np.int64)], 0
    while at < len(one):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, side="right")))
        some, at = one[at:upto], upto
        n = few[of[some]]
        a = np.repeat(some, n)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + begins[of[a]]
        near = (np.bitwise_count(prints[a] ^ prints[b]) <= MOST_APART) & (a != b)
        found.append(np.stack([a[near], b[near]], axis=1))
    links = np.concatenate(found)
    dense = (np.bincount(of[links[:, 0]], minlength=len(sizes)) > LINKS * sizes) | (few < sizes)
    trees = [begins[k] + np.array(list(_forest(prints[begins[k] :][: sizes[k]], home[begins[k] :][: sizes[k]])), np.int64).reshape(-1, 2)
             for k in np.flatnonzero(dense)]
    return np.concatenate([links[~dense[of[links[:, 0]]]], *trees])


def _linked(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each run of rows with equal ``key``."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        group = np.stack([rows[c].to_numpy() for c in key])
        begins = np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0)))
        prints = rows["print"].to_numpy()
        sizes = np.diff(np.append(begins, len(prints)))
        pair = np.sort(prints[_links(prints.view(np.uint64), rows["home"].to_numpy(), begins, sizes)], axis=1)
        pair = np.unique(pair, axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pair[:, 0]), pa.array(pair[:, 1])], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and all(batch[c][-1] == held[0][c][0] for c in key):
            held.append(batch)
        elif len(batch):
            rows = pa.Table.from_batches([*held, batch])
            group = np.stack([rows[c].to_numpy() for c in key])
            cut = int(np.argmax((group == group[:, -1:]).all(axis=0)))
            if cut:
                yield links(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
    if held:
        yield links(pa.Table.from_batches(held))


def near_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) of different values of ``print``, each within MOST_APART bits, that
    connect all such values. ``prints`` has each value once."""
    n = prints.count()
    parts = 3 if n <= THREE_PARTS else 2
    rows, key = prints.mapInArrow(lambda b: _anchored(b, parts), "anchor long, home boolean, print long"), ["anchor"]
    if n > BLOCK:
        # Anchors with very many members are cut into blocks, and each block meets each.
        blocks = rows.groupBy("anchor").agg(F.ceil(F.count("print") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
        blocks = F.coalesce("blocks", F.lit(1)), stored(blocks, "crowded")
        own = F.pmod(F.xxhash64("print"), blocks[0]).cast("int")
        rows = rows.join(blocks[1], "anchor", "left").withColumns(
            {"own": own, "other": F.explode(F.sequence(F.lit(0), blocks[0] - 1))}
        ).select("anchor", "home", "print", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        key = ["anchor", "low", "high"]
    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(lambda b: _linked(b, key), "a long, b long")


def fingerprint_groups(docs: DataFrame, width: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``, which has doc_id
    and text.

    Fingerprints that differ in MOST_APART bits at most are linked; component_id is the
    smallest doc_id reachable over links. A text with fewer than ``width`` words is one
    shingle. Null, empty and blank texts have the fingerprint 0, which links like any
    other. Rows are taken by their fingerprints, also where they share a doc_id or have
    none; a group without any doc_id has no component_id. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prints = stored(docs.mapInArrow(lambda rows: _fingerprints(rows, width), "doc_id long, print long"), "prints")
    least = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "different")
    groups = connected_components(near_prints(least.select("print")), "a", "b").withColumnRenamed("id", "print")
    placed = stored(least.join(groups, "print", "left").select("print", "least", F.coalesce("component", "print").alias("component")), "placed")
    named = placed.join(placed.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return prints.join(named.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents have nearly the same fingerprint."""
    return fingerprint_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
