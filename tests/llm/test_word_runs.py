import hashlib
import random

import numpy as np
import pytest

from tollgate.llm.word_runs import COVER, SPAN, Agreement, run_digests, runs_of, word_runs


def all_runs(words):
    """Every period, word by word."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q) and not any(
                all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q)
            ):
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    n, kinds = rng.choice([0, 1, 5, 6, 20, 100, 400]), rng.choice([1, 2, 3, 20])
    words = [rng.randrange(kinds) for _ in range(n)]
    if n > 20 and rng.random() < 0.7:
        a = rng.randrange(n)
        p = 1 + rng.randrange(max(1, (n - a) // 3))
        words = words[:a] + [words[a + i % p] for i in range(n - a)]
    return words


def test_cover_has_every_difference():
    assert {(a - b) % SPAN for a in COVER for b in COVER} == set(range(SPAN))


def test_agreement_equals_comparison_word_by_word():
    rng = random.Random(3)
    for _ in range(30):
        words = [*repetitive(rng), -1]
        pairs = [(i, j) for i in range(0, len(words), 7) for j in range(len(words)) if i != j]
        if not pairs:
            continue
        got = Agreement(np.array(words))(*np.array(pairs).T)
        for (i, j), n in zip(pairs, got.tolist()):
            assert words[i : i + n] == words[j : j + n] and words[i + n : i + n + 1] != words[j + n : j + n + 1]


def test_runs_equal_every_period_tried():
    rng = random.Random(1)
    for _ in range(150):
        texts = [repetitive(rng) for _ in range(rng.randrange(8))]
        got = runs_of([np.array(t, np.int64) for t in texts])
        assert [[tuple(r) for r in g.tolist()] for g in got] == [all_runs(t) for t in texts]


ROWS = [
    (1, "so it goes " * 5 + "on", "x"), (2, None, "x"), (3, "", "x"), (4, " \n\t ", "x"), (5, "no run in here", None),
    (6, "a " * 60_000, "x"), (6, "a " * 60_000, "x"), (None, "b b\tb b\nb b", "x"), (7, "A a A a A a a a", "x"),
]


def test_documents_and_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.n_words): ([tuple(x) for x in r.runs], r.collapsed) for r in word_runs(docs).collect()}
    assert got == {
        (1, 16): ([(0, 15, 3)], "so it goes on"), (2, 0): ([], ""), (3, 0): ([], ""), (4, 0): ([], ""),
        (5, 4): ([], "no run in here"), (6, 60_000): ([(0, 60_000, 1)], "a"), (None, 6): ([(0, 6, 1)], "b"),
        (7, 8): ([], "A a A a A a a a"),
    }
    assert word_runs(docs).count() == len(ROWS)
    assert word_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [
    "x x x x x x y z y z y z y z y z y z y z",  # one word 6 times, then two words 7 times
    "x x x x x x | y y y y y y",
])
def test_digests(spark, text):
    words = text.split()
    runs = all_runs(words)
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]))
    row = run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (len(runs), *best, 1000 * best[1] // best[2])
    assert row[0].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, nothing, nothing)
