import random
import re

import numpy as np
import xxhash

from tollgate.llm.fingerprints import MOST_APART, fingerprint, fingerprint_groups, near_prints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values):
    """The smallest member of each value's group, over all pairs."""
    top = {v: v for v in values}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= MOST_APART:
                low, high = sorted((find(a), find(b)))
                top[high] = low
    return {v: find(v) for v in values}


def flipped(rng, value, n):
    for b in rng.sample(range(64), n):
        value ^= 1 << b
    return value


def test_fingerprint_is_the_majority_of_shingle_hashes():
    rng = random.Random(2)
    for n in (0, 1, 3, 4, 5, 6, 50, 20_000):
        text = "  ".join(rng.choice(["Sun", "rain\t", "ÉTÉ", "a"]) for _ in range(n))
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_near_prints_connect_what_all_pairs_connect(spark):
    rng = random.Random(8)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        values.add(value)
        for _ in range(rng.randrange(4)):
            values.add(value := flipped(rng, value, rng.randrange(1, 7)))
    centre = rng.getrandbits(64)  # a crowded neighbourhood
    values |= {flipped(rng, centre, rng.randrange(1, 5)) for _ in range(700)}
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = near_prints(spark.createDataFrame([(v,) for v in signed], "print long")).collect()
    assert len(links) < 100 * len(values)
    top = {v: v for v in values}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for a, b in links:
        a, b = a % (1 << 64), b % (1 << 64)
        assert a != b and (a ^ b).bit_count() <= MOST_APART
        low, high = sorted((find(a), find(b)))
        top[high] = low
    assert {v: find(v) for v in values} == groups_of(values)


def test_documents_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(900, None), (30, ""), (31, " \n"), (32, "ab"), (33, "AB"), (None, "ab"), (None, "nobody else says this"), (34, "x " * 60_000)]
    for group in range(20):
        base = [str(rng.randrange(500)) for _ in range(rng.choice([5, 60, 400]))]
        for _ in range(rng.randrange(1, 6)):
            rows.append((1000 + len(rows), " ".join(w if rng.random() > 0.01 else "new" for w in base)))
    rows += rows[-3:]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component long")
    got = fingerprint_groups(docs).collect()
    prints = {t: plain_fingerprint(t) for _, t in rows}
    group = groups_of(sorted(set(prints.values())))
    least = {}
    for i, t in rows:
        if i is not None:
            least[group[prints[t]]] = min(i, least.get(group[prints[t]], i))
    want = [(i, f"{prints[t]:016x}", least.get(group[prints[t]])) for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert fingerprint_groups(docs.limit(0)).count() == 0
