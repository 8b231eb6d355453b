"""Byte-level byte-pair encoding with a given vocabulary, and its decoding.

A text is cut into pieces by the vocabulary's split pattern. Inside a piece, the
adjacent pair of tokens whose joint bytes have the lowest rank merges first, the
leftmost at a tie. A segment tree over the piece's byte positions holds each live
token's pair rank with its right neighbour; its root names the next merge, and
the merge updates the three positions it touches. Trees of pieces of like length
lie in one array and advance together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.pieces import PieceEncoder, in_chunks
from tollgate.llm.text_columns import whole

#: Tree nodes that are worked on together.
TOGETHER = 1 << 18

_NONE = np.iinfo(np.int64).max


class ByteBPE:
    """Encoder for one rank file: lines of base64 bytes and rank."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.texts = PieceEncoder(self.encode_pieces)
        merges = {
            (self.ranks[t[:k]] << 32) | self.ranks[t[k:]]: r
            for t, r in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.pair_ranks = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        # Most lookups are of two single bytes; these have a table of their own.
        one, two = np.divmod(np.arange(1 << 16), 256)
        self.byte_pairs = self._rank(self.byte_ids[one], self.byte_ids[two])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's joint bytes; _NONE for a missing side or rank."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], _NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """Token ids of pieces of at most ``width`` bytes, a power of two."""
        n, row = len(pieces), np.arange(len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        # One column more: the neighbour of the last token and of the first.
        ids = np.full((n, width + 1), -1, np.int64)
        inside = np.arange(width + 1) < lengths[:, None]
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        ids[inside] = self.byte_ids[flat]
        after = np.minimum(np.arange(1, width + 2), lengths[:, None])
        after[after == lengths[:, None]] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width

        def entry(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == _NONE, _NONE, rank * width + at)

        tree = np.full((n, 2 * width), _NONE, np.int64)
        pairs = np.append(self.byte_pairs[(flat[:-1].astype(np.int64) << 8) | flat[1:]], _NONE)
        pairs[np.cumsum(lengths) - 1] = _NONE
        places = np.nonzero(inside)[1]
        tree[:, width:][inside[:, :width]] = entry(pairs, places)
        for k in range(width - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
        while True:
            row = row[tree[row, 1] != _NONE]
            if not len(row):
                break
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            beyond, previous = after[row, gone], before[row, at]
            ids[row, at] = rank
            ids[row, gone] = -1
            after[row, at] = beyond
            before[row, beyond] = at
            before[row, 0] = width
            leaves = (
                (at, entry(self._rank(rank, ids[row, beyond]), at)),
                (gone, np.full(len(row), _NONE)),
                (previous, entry(self._rank(ids[row, previous], rank), previous)),
            )
            for place, value in leaves:
                real = place < width
                of, node = row[real], place[real] + width
                tree[of, node] = value[real]
                while len(node) and node[0] > 1:
                    node = node >> 1
                    tree[of, node] = np.minimum(tree[of, 2 * node], tree[of, 2 * node + 1])
        live = ids >= 0
        ends, out = np.cumsum(live.sum(axis=1)).tolist(), ids[live].astype(np.int32)
        return [out[a:b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """Token ids of each non-empty piece, of any length."""
        raw = [p.encode() for p in pieces]
        out = [np.array([self.ranks[p]], np.int32) if p in self.ranks else None for p in raw]
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            if out[i] is None:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, where in by_width.items():
            step = max(1, TOGETHER // width)
            for k in range(0, len(where), step):
                some = where[k : k + step]
                for i, ids in zip(some, self._merge([raw[i] for i in some], width)):
                    out[i] = ids
        return out

    def encode_texts(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        return self.texts.encode_texts(texts)


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteBPE:
    """Built once per worker process."""
    return ByteBPE(rank_file)


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token id."""
    pairs = [line.split() for line in rank_file.splitlines() if line]
    return {int(rank): base64.b64decode(token) for token, rank in pairs}


def _encoded(batches: Iterator[pa.RecordBatch], rank_file: bytes, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches with token ids in place of the texts in their last column, cut into
    smaller ones."""
    codec = _codec(rank_file)
    for batch in batches:
        at = 0
        for some in in_chunks(batch.column(batch.num_columns - 1)):
            rest = batch.slice(at, len(some)).columns[:-1]
            at += len(some)
            yield pa.RecordBatch.from_arrays([*rest, codec.encode_texts(some)], names=names)


def _decoded(
    batches: Iterator[pa.RecordBatch], rank_file: bytes, place: int, names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Batches with one more column: the bytes of the token ids in column ``place``."""
    token = _tokens(rank_file).__getitem__
    for batch in batches:
        lists = batch.column(place).fill_null([])
        offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
        out = [b"".join(map(token, ids[a:b].tolist())) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=names)


def _rank_file(spark: SparkSession, path: str):
    """The rank file, read once, here, and sent to the workers."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(
    docs: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """``docs`` with the token ids of each whole text in place of the text column.

    A null or empty text has none. No special tokens are recognised or added. With
    ``decoded``, a column of that name holds the bytes that the ids stand for; both
    steps then share one worker process per task.
    """
    ranks = _rank_file(docs.sparkSession, ranks_path)
    rest = [c for c in docs.columns if c not in (text, into, decoded)]
    names = [*rest, into]
    kept = docs.select(*(F.col(f"`{c}`") for c in rest), whole(F.col(f"`{text}`")).alias(text))
    schema = kept.drop(text).withColumn(into, F.lit(None).cast("array<int>")).schema
    if decoded is None:
        return kept.mapInArrow(lambda rows: _encoded(rows, ranks.value, names), schema)

    def there_and_back(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(rows, ranks.value, names), ranks.value, len(rest), [*names, decoded])

    return kept.mapInArrow(there_and_back, schema.add(decoded, "binary"))


def decode(tokens: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its ids stand for; null ids give none."""
    ranks = _rank_file(tokens.sparkSession, ranks_path)
    tokens = tokens.drop(into)
    place, names = tokens.columns.index(ids), [*tokens.columns, into]
    schema = tokens.withColumn(into, F.lit(None).cast("binary")).schema
    return tokens.mapInArrow(lambda rows: _decoded(rows, ranks.value, place, names), schema)


def encoded_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Documents as token ids, by the 50k vocabulary in ``folder`` (TOKENIZER_DIR
    if not given)."""
    return encode(docs, os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the
    bytes that they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode(docs, path, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
