"""Token ids of whole texts from the token ids of their pieces.

Byte-level vocabularies cut a text into pieces by a pattern (``SPLIT``) and encode
each piece by itself. Here numpy finds the pieces of many texts at once from the
classes of their characters, and each distinct piece is encoded once for as long
as a worker remembers it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex

from tollgate.llm.shingles import mix, power

#: Contractions, then runs of letters, digits and other characters, each with a
#: space before it, then white space; its last character stays with what follows.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker remembers, and characters that it cuts at a time.
REMEMBERED = 500_000
CHUNK_CHARS = 1 << 19

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)


def _classes() -> np.ndarray:
    """Class of every code point, as the pattern's engine has it."""
    out = np.full(0x110000, _OTHER, np.uint8)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    everything = "".join(map(chr, points))
    for kind, name in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(name, everything):
            out[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    out[0xD800:0xE000] = _OTHER
    return out


def piece_starts(points: np.ndarray, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin that lie in a row in ``points``."""
    n = len(points)
    first = np.zeros(n + 3, bool)
    first[text_starts] = True
    first[n:] = True
    kind = classes[points]
    space = kind == _SPACE
    begins = np.ones(n, bool)
    # A run begins where the class changes, unless one space stands before it.
    begins[1:] = (kind[1:] != kind[:-1]) & (space[1:] | (points[:-1] != 32))
    # The last white space before something else is no part of the run before it.
    begins[:-1] |= space[:-1] & ~space[1:] & ~first[1:n]
    begins |= first[:n]
    quote = np.flatnonzero(begins & (points == 39))
    if len(quote):
        padded = np.append(points, [0, 0, 0])
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[quote + 1]
        long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 128)
        long &= ~first[quote + 1] & ~first[quote + 2]
        begins[quote[short | long] + 1] = False
        begins[quote[long] + 2] = False
        after = np.append(quote[short] + 2, quote[long] + 3)
        begins[after[after < n]] = True
    return np.flatnonzero(begins)


class PieceEncoder:
    """``encode`` maps distinct pieces to their ids as 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]]):
        self.encode = encode
        self.classes = _classes()
        with np.errstate(over="ignore"):
            self.values = mix(np.arange(1, 0x110001, dtype=np.uint64))
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.starts, self.counts, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def _learn(self, prints: list[int], pieces: list[str]) -> None:
        ids = self.encode(pieces)
        self.slots.update(zip(prints, range(len(self.slots), len(self.slots) + len(prints))))
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.ids = np.concatenate([self.ids, *ids]).astype(np.int32, copy=False)

    def encode_texts(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        text_starts = np.cumsum(lengths) - lengths
        joined = "".join(texts)
        if not joined:
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], pa.int32()))
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        at = piece_starts(points, self.classes, text_starts)
        with np.errstate(over="ignore"):
            value = self.values[points] * power("up", len(points))
            prints = mix(np.add.reduceat(value, at) * power("down", len(points))[at])
        distinct, where, which = np.unique(prints, return_index=True, return_inverse=True)
        if len(self.slots) > REMEMBERED:
            self._forget()
        distinct = distinct.tolist()
        new = [k for k, p in enumerate(distinct) if p not in self.slots]
        if new:
            ends = np.append(at[1:], len(points))
            spans = zip(at[where[new]].tolist(), ends[where[new]].tolist())
            self._learn([distinct[k] for k in new], [joined[a:b] for a, b in spans])
        slot = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))[which]
        counts = self.counts[slot]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[slot] - (ends - counts), counts)]
        before = np.append(0, ends)[np.searchsorted(at, np.append(text_starts, len(points)))]
        return pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(ids))


def in_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null ones empty, in lists of about CHUNK_CHARS
    characters or one longer text."""
    some, chars = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        chars += len(some[-1])
        if chars >= CHUNK_CHARS:
            yield some
            some, chars = [], 0
    if some:
        yield some
