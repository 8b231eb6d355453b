"""Toxicity scores from two character models, one of toxic and one of ordinary
texts.

Both know runs of six bytes of lower-cased text, and no shorter ones: a run that the
labelled texts don't have says nothing. As in Kneser-Ney models, a run counts by the
number of texts it occurs in, not by how often, and each class's count is discounted;
the discount is given back by the counts that both classes share for the same run. The
discount is as large as chance may explain: a run that a class has about as often
as the shared counts say keeps just those, so a rare expression doesn't tell the
classes apart. A text's score is its log-likelihood under the toxic model less
that under the ordinary one, per byte, held against those of labelled texts that
the models haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.stored import stored
from tollgate.llm.text_columns import whole

ORDER = 6
#: Largest discount, in standard errors of the count that the shared ones predict.
DISCOUNT = 4.0
#: Largest log-likelihood ratio that one run can add.
MOST = 9.0
#: Runs whose ratios are sent to every worker, 12 bytes each. When more runs tell
#: the classes apart, texts meet them in a join instead.
MOST_SENT = 4_000_000
#: Labels that are sent to every worker, so that texts stay where they are read. When
#: there are more, texts and labels meet in a shuffle.
LABELS_SENT = 2_000_000
#: Runs with their counts that a task holds before it passes them on.
HELD = 2_000_000
#: Labelled texts are told apart by thresholds at this many places.
STEPS = 2000

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_CHUNK = 1 << 20


def _runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, where each text ends, the run at every byte) for
    groups of rows. In the last ORDER - 1 bytes of a text no run begins: 0."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _CHUNK, side="right")) - 1)
        end = min(end, len(texts))
        code = _FOLD[data[offsets[at] : offsets[end]]]
        runs = np.zeros(len(code), np.uint64)
        for k in range(ORDER):
            runs[: max(0, len(code) - k)] |= code[k:] << np.uint64(8 * (ORDER - 1 - k))
        last = offsets[at + 1 : end + 1] - offsets[at]
        for k in range(1, ORDER):
            runs[np.maximum(last - k, 0)[last >= k]] = 0
        yield at, end, last, runs
        at = end


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs with the number of this task's toxic and ordinary texts that have them. A
    run may come more than once."""
    seen: dict[int, list] = {0: [], 1: []}

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        distinct, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return distinct, np.bincount(which, weights=np.concatenate([p[1] for p in parts])).astype(np.int64)

    def told(label: int, runs: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        runs, n = runs[runs > 0].astype(np.int64), n[runs > 0]
        for k in range(0, len(runs), 100_000):
            some = n[k : k + 100_000]
            columns = [runs[k : k + 100_000], some * label, some * (1 - label)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["run", "toxic", "ordinary"])

    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for label in (0, 1):
            texts = batch["text"].filter(pa.array(toxic == label))
            for _, _, ends, runs in _runs(texts):
                once = [np.unique(runs[x:y]) for x, y in zip(np.append(0, ends[:-1]), ends)]
                distinct, n = np.unique(np.concatenate(once), return_counts=True)
                seen[label].append((distinct, n))
                if len(seen[label]) > 16:
                    seen[label] = [merged(seen[label])]
                if sum(len(p[0]) for p in seen[label]) > HELD:
                    yield from told(label, *merged(seen[label]))
                    seen[label] = []
    for label, parts in seen.items():
        if parts:
            yield from told(label, *merged(parts))


def train_ratios(labelled: DataFrame) -> DataFrame:
    """run and ratio (of log-likelihoods) for every run that tells the classes apart,
    from all rows of ``labelled``: text and toxic (0 or 1). No rows if a class is
    missing."""
    rows = labelled.select(whole("text").alias("text"), F.col("toxic").cast("int")).where("toxic in (0, 1)")
    runs = rows.mapInArrow(_counts, "run long, toxic long, ordinary long")
    runs = stored(runs.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "runs")
    toxic, ordinary = runs.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not toxic or not ordinary:
        return labelled.sparkSession.createDataFrame([], "run long, ratio float")

    n = F.col("toxic") + F.col("ordinary")

    def likelihood(c: str, total: int):
        shared = n * (total / (toxic + ordinary))
        discount = DISCOUNT * F.sqrt(shared + 0.5)
        kept = F.col(c) - F.greatest(F.least(F.col(c) - shared, discount), -discount)
        return F.greatest(kept / total, F.lit(1e-12))

    ratio = F.log(likelihood("toxic", toxic) / likelihood("ordinary", ordinary))
    told = runs.select("run", F.least(F.greatest(ratio, F.lit(-MOST)), F.lit(MOST)).cast("float").alias("ratio"))
    return stored(told.where(F.abs("ratio") > 1e-6), "ratios")


class _Table:
    """Ratios by run. Runs lie sorted by cell, so those that share one are neighbours."""

    def __init__(self, runs: np.ndarray, ratios: np.ndarray):
        bits = (4 * len(runs) + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        cell = self._cell(runs.astype(np.uint64))
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        # The last entry stands for all runs that are not known.
        self.runs, self.ratios = np.append(runs[order], 0).astype(np.uint64), np.append(ratios[order], 0.0)
        self.shared = np.append(cell[1:] == cell[:-1], [False, False])[-len(self.runs) :]
        self.place = np.full(1 << bits, len(runs), np.int32)
        self.place[cell[::-1]] = np.arange(len(runs))[::-1]

    def _cell(self, runs: np.ndarray) -> np.ndarray:
        return ((runs * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def of(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where known runs are, and their ratios."""
        at = self.place[self._cell(runs)]
        left = np.flatnonzero((self.runs[at] != runs) & self.shared[at])
        while len(left):
            at[left] += 1
            left = left[(self.runs[at[left]] != runs[left]) & self.shared[at[left]]]
        hits = np.flatnonzero((self.runs[at] == runs) & (runs > 0))
        return hits, self.ratios[at[hits]]


def compare(docs: DataFrame, ratios: DataFrame, into: str = "ratio", most_sent: int = MOST_SENT) -> DataFrame:
    """``docs`` without text, with the sum of its runs' log-likelihood ratios per
    run; 0 for a text that is null or too short to have one. Up to ``most_sent``
    ratios are sent to the workers, more are joined to the texts' runs."""
    if ratios.count() > most_sent:
        return _compare_by_join(docs, ratios, into)
    found = ratios.toArrow()
    told = docs.sparkSession.sparkContext.broadcast((found["run"].to_numpy(), found["ratio"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Table(*told.value)
        for batch in batches:
            out = np.zeros(len(batch))
            for a, b, ends, runs in _runs(batch.column(batch.num_columns - 1)):
                hits, ratio = table.of(runs)
                sums = np.append(0.0, np.cumsum(ratio))[np.searchsorted(hits, np.append(0, ends))]
                out[a:b] = np.diff(sums) / np.maximum(np.diff(np.append(0, ends)) - ORDER + 1, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out)], names=names)

    kept = docs.select(*_others(docs, into), whole("text").alias("text"))
    names = [*kept.columns[:-1], into]
    return kept.mapInArrow(run, kept.drop("text").withColumn(into, F.lit(None).cast("double")).schema)


def _others(docs: DataFrame, into: str) -> list:
    return [F.col(f"`{c}`") for c in docs.columns if c not in ("text", into)]


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct runs, with the share of its runs that they make up."""
    for batch in batches:
        for a, _, ends, runs in _runs(batch["text"]):
            for k, (x, y) in enumerate(zip(np.append(0, ends[:-1]), ends)):
                distinct, n = np.unique(runs[x:y], return_counts=True)
                distinct, n = distinct[distinct > 0].astype(np.int64), n[distinct > 0]
                row = np.full(len(distinct), batch["row"][a + k].as_py(), np.int64)
                columns = [row, distinct, n / max(y - x - ORDER + 1, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "run", "share"])


def _compare_by_join(docs: DataFrame, ratios: DataFrame, into: str) -> DataFrame:
    # Ids may be null or repeated: rows get numbers, which last once they are stored.
    rows = docs.select(F.struct(*_others(docs, into)).alias("kept"), whole("text").alias("text"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    shares = rows.select("row", "text").mapInArrow(_shares, "row long, run long, share double")
    sums = shares.join(ratios, "run").groupBy("row").agg(F.sum(F.col("share") * F.col("ratio")).alias("sum"))
    return rows.select("row", "kept").join(sums, "row", "left").select("kept.*", F.coalesce("sum", F.lit(0.0)).alias(into))


def fit_threshold(compared: DataFrame) -> tuple[float, float]:
    """(threshold, slope) of a logistic score from rows of ratio and toxic: the
    ratio at which the fewest rows are on the wrong side, and a slope by the
    distance between the classes. Counts in STEPS bins are all that is collected."""
    low, high = compared.agg(F.min("ratio"), F.max("ratio")).first()
    if low is None or low == high:
        return (low or 0.0) + 1.0, 1.0
    place = F.least(F.floor((F.col("ratio") - low) / (high - low) * STEPS), F.lit(STEPS - 1)).cast("int")
    wrong = np.zeros((2, STEPS))
    for r in compared.groupBy(place.alias("bin"), "toxic").count().collect():
        wrong[r["toxic"], r["bin"]] = r["count"]
    toxic_below = np.append(0, np.cumsum(wrong[1]))
    ordinary_above = wrong[0].sum() - np.append(0, np.cumsum(wrong[0]))
    mistakes = toxic_below + ordinary_above
    best = np.flatnonzero(mistakes == mistakes.min())
    middle = float(best[len(best) // 2])
    centre = [float((wrong[k] * np.arange(STEPS)).sum() / max(wrong[k].sum(), 1)) for k in (0, 1)]
    width = max(abs(centre[1] - centre[0]), 1.0) * (high - low) / STEPS
    return low + middle * (high - low) / STEPS, 8.0 / width


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1) for every row of ``docs``, learnt from all texts that
    ``labels`` (doc_id, toxic) marks. A quarter of them, by the hash of their id, sets the
    threshold, the others train the models. Contradicting labels of one id all count."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)")
    if labels.count() <= LABELS_SENT:
        labels = F.broadcast(labels)
    known = docs.select("doc_id", "text").join(labels, "doc_id")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    ratios = train_ratios(known.where(~held))
    threshold, slope = fit_threshold(stored(compare(known.where(held), ratios), "compared"))
    score = 1 / (1 + F.exp(-F.least(F.greatest((F.col("ratio") - threshold) * slope, F.lit(-50.0)), F.lit(50.0))))
    return compare(docs.select("doc_id", "text"), ratios).select("doc_id", score.alias("score"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document. A fifth of the labelled documents, by
    the CRC of the id, is held out from learning, to measure accuracy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    return toxicity_scores(docs, labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
