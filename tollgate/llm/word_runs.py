"""Stretches of a text in which the same few words come again and again.

A run repeats its first ``period`` words at least REPEATS times over. Every such run
of period q holds at least that many points of the grid 0, q, 2q, ..., and the words
at these points are equal; so few points are left to look at over all periods. From
each, the run is measured by how far the text agrees with itself q words on, both
ways.

That is answered by suffixes that begin at sampled places only: those whose number
modulo SPAN lies in COVER. Any two places have both a sampled place within SPAN words,
at equal distance. Up to there words are compared; from there on, the sampled suffixes
were sorted beforehand, and a table of minima tells how much two of them share.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run is at least so many words, and so many periods, long.
SHORTEST = 6
REPEATS = 4
#: Every difference modulo SPAN is one of two members of COVER.
SPAN = 31
COVER = (1, 5, 11, 24, 25, 27)
#: Words of several texts that are searched together (a longer text goes alone).
TOGETHER = 1 << 18
#: Pairs of places that are compared at once.
PAIRS = 1 << 15

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"

_SHIFT = np.array([
    [next(d for d in range(SPAN) if (a + d) % SPAN in COVER and (b + d) % SPAN in COVER) for b in range(SPAN)] for a in range(SPAN)
])


class Agreement:
    """How many numbers from two places of a sequence on are equal.

    The sequence's last number must occur nowhere else in it.
    """

    def __init__(self, numbers: np.ndarray):
        self.numbers = np.append(numbers, np.zeros(3 * SPAN, numbers.dtype))
        self.spans = np.lib.stride_tricks.sliding_window_view(self.numbers, SPAN)
        places = np.flatnonzero(np.isin(np.arange(len(numbers)) % SPAN, COVER))
        self.index = np.zeros(len(self.numbers), np.int64)
        self.index[places] = np.arange(len(places))
        # Names of 1, 2, 4, ... spans from each sampled place on, and the place behind
        # these spans. The last place stands for what lies beyond the end.
        whole = np.ascontiguousarray(self.spans[places]).view(np.dtype((np.void, SPAN * numbers.itemsize))).ravel()
        names = [np.append(np.unique(whole, return_inverse=True)[1].ravel() + 1, 0)]
        behind = places + SPAN
        behind = [np.append(np.where(behind < len(numbers), self.index[behind], len(places)), len(places))]
        while names[-1].max() < len(places):
            pair = names[-1] * (len(places) + 2) + names[-1][behind[-1]]
            names.append(np.unique(pair, return_inverse=True)[1].ravel())
            behind.append(behind[-1][behind[-1]])
        order = np.argsort(names[-1][:-1], kind="stable")
        self.rank = np.empty(len(places), np.int64)
        self.rank[order] = np.arange(len(places))
        self.minima = [self._shared(names, behind, order[:-1], order[1:])]
        while 2 << (len(self.minima) - 1) <= len(self.minima[0]):
            step, last = 1 << (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _shared(names: list[np.ndarray], behind: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whole spans that the suffixes from places ``a`` and ``b`` on have in common."""
        spans = np.zeros(len(a), np.int64)
        for level in range(len(names) - 1, -1, -1):
            same = names[level][a] == names[level][b]
            spans += same * (1 << level)
            a, b = (np.where(same, behind[level][x], x) for x in (a, b))
        return spans

    def _first_difference(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal numbers from ``a`` and ``b`` on, SPAN at most."""
        differ = self.spans[a] != self.spans[b]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), SPAN)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, the equal numbers from there on."""
        if len(a) > PAIRS:
            cuts = range(0, len(a), PAIRS)
            return np.concatenate([self(a[k : k + PAIRS], b[k : k + PAIRS]) for k in cuts])
        shift = _SHIFT[a % SPAN, b % SPAN]
        out = self._first_difference(a, b)
        far = np.flatnonzero(out >= shift)
        x, y = (self.rank[self.index[p[far] + shift[far]]] for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        spans = np.zeros(len(far), np.int64)
        for k in np.unique(level):
            at, table = level == k, self.minima[k]
            spans[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
        past = shift[far] + spans * SPAN
        out[far] = past + self._first_difference(a[far] + past, b[far] + past)
        return out


def _on_grid(numbers: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of first place, last place and period: stretches of grid points from which
    on the words at REPEATS points are equal. Texts lie in ``numbers`` by length, so that
    long periods look at the long ones only."""
    if lengths[-1] < SHORTEST:
        return np.empty((0, 3), np.int64)
    periods = np.arange(1, int(lengths[-1]) // REPEATS + 1)
    first = begins[np.searchsorted(lengths, np.maximum(SHORTEST, REPEATS * periods))]
    places, counts = [np.empty(0, np.int64)], []
    for q, begin in zip(periods.tolist(), first.tolist()):
        grid = numbers[begin::q]
        same = grid[1:] == grid[:-1]
        for _ in range(REPEATS - 2):
            same = same[1:] & same[:-1]
        (at,) = same.nonzero()
        counts.append(len(at))
        if len(at):
            places.append(begin + at * q)
    place, period = np.concatenate(places), np.repeat(periods, counts)
    new = np.append(True, (period[1:] != period[:-1]) | (place[1:] - place[:-1] != period[1:]))[: len(place)]
    return np.stack([place[new], place[np.append(new[1:], True)[: len(place)]], period[new]], axis=1)


def _measured(numbers: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs on the grid, each also with the
    multiples of its period."""
    ahead, back = Agreement(numbers), Agreement(np.append(numbers[::-1], numbers.min() - 1))
    found = [np.empty((0, 3), np.int64)]
    while len(grid):
        place, last, period = grid.T
        after = ahead(place, place + period)
        before = back(len(numbers) - place, len(numbers) - place - period)
        length = before + period + after
        long = length >= np.maximum(SHORTEST, REPEATS * period)
        found.append(np.stack([place - before, length, period], axis=1)[long])
        # The words after the agreement differ: the next run begins behind them.
        place = place + (after // period + 1) * period
        grid = np.stack([place, last, period], axis=1)[place <= last]
    return np.concatenate(found)


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each sequence of word numbers (0 or more) its runs, one row of start, length
    and smallest period each, by start and period."""
    out = [np.empty((0, 3), np.int64)] * len(texts)
    order = sorted(range(len(texts)), key=lambda k: len(texts[k]))

    def joined(which: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A number of its own after each text keeps runs inside it.
        parts = [x for k, t in enumerate(which) for x in (texts[t], np.array([-1 - k]))]
        lengths = np.array([len(texts[t]) for t in which], np.int64)
        return np.concatenate([np.empty(0, np.int64), *parts]), np.cumsum(lengths + 1) - lengths - 1, lengths

    if not texts:
        return out
    numbers, begins, lengths = joined(order)
    grid = _on_grid(numbers, begins, lengths)
    if not len(grid):
        return out
    # Most texts have no such grid points; the others are looked at alone.
    order = [order[k] for k in np.unique(np.searchsorted(begins, grid[:, 0], side="right") - 1)]
    numbers, begins, lengths = joined(order)
    found = np.unique(_measured(numbers, _on_grid(numbers, begins, lengths)), axis=0)
    if len(found):
        found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    text = np.searchsorted(begins, found[:, 0], side="right") - 1
    found[:, 0] -= begins[text]
    for k in np.unique(text):
        out[order[k]] = found[text == k]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = itertools.compress(words, np.cumsum(edge[:-1]) == 0)
    return b" ".join(words)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def done(ids: list, texts: list[list[bytes]], numbers: list[np.ndarray]) -> pa.RecordBatch:
        runs = runs_of(numbers)
        flat = np.concatenate([np.empty((0, 3), np.int64), *runs])
        structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], names=["start", "length", "period"])
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        collapsed = pa.array([_collapsed(w, r) for w, r in zip(texts, runs)], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(w) for w in texts], pa.int64()), pa.ListArray.from_arrays(offsets, structs), collapsed],
            names=["doc_id", "n_words", "runs", "collapsed"],
        )

    for batch in batches:
        ids, texts, numbers, held = [], [], [], 0
        known = defaultdict(itertools.count().__next__)
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
            words = (text.as_py() or b"").split()
            if ids and held + len(words) > TOGETHER:
                yield done(ids, texts, numbers)
                ids, texts, numbers, held = [], [], [], 0
                known = defaultdict(itertools.count().__next__)
            ids.append(doc_id)
            texts.append(words)
            numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            held += len(words)
        if ids:
            yield done(ids, texts, numbers)


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of ``docs``, which has doc_id
    and text.

    Words are what lies between spaces, tabs and line ends, and are equal only letter
    for letter. ``runs`` holds start (word number from 0), length and smallest period
    of each run that no neighbouring word extends, by start and period. ``collapsed``
    is the text with only the first period of each run, words joined by one space.
    A null or empty text has no words, no runs and an empty ``collapsed``. Rows are
    taken one by one, whatever their ids; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_searched, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def _more_repeats(a: Column, b: Column) -> Column:
    """Order of two runs: more periods first, then the earlier, then the shorter period."""
    left, right = a["length"] * b["period"], b["length"] * a["period"]
    before = (left > right) | ((left == right) & ((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))))
    return F.when(before, -1).when((left == right) & (a["start"] == b["start"]) & (a["period"] == b["period"]), 0).otherwise(1)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most repeats, and checksums of all
    runs and of the collapsed text."""
    top = F.get(F.array_sort("runs", _more_repeats), F.lit(0))
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    return word_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
