import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tollgate.llm.byte_bpe import ByteBPE, decode, encode
from tollgate.llm.nearest import nearest, nearest_embeddings
from tollgate.llm.pieces import SPLIT
from tollgate.llm.token_store import read_tokens, write_tokens
from tollgate.llm.url_rules import judge_urls, without_references
from tollgate.llm import nearest as search, warc
from tollgate.llm.warc import read_archive, write_archive


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_texts():
    rng = random.Random(4)
    letters = "ab é1 !\n\t 's'llt😀日xyzTHE\x1c "
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(400)]
    return [*texts, "", " ", "don't we'll\n\n  go", "<|endoftext|>", "".join(rng.choice("abcdefgh") for _ in range(3000)), "!" * 500]


def test_encoding_equals_the_public_library_and_decodes(spark, ranks):
    with open(ranks, "rb") as f:
        known = ByteBPE(f.read()).ranks
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
    rows = [(k, t, "x") for k, t in enumerate(odd_texts())] + [(9999, None, "x")]
    out = decode(encode(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), ranks), ranks).collect()
    texts = {k: t or "" for k, t, _ in rows}
    assert len(out) == len(rows)
    for r in out:
        assert list(r.token_ids) == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_token_files_hold_documents_in_order(spark, ranks, tmp_out):
    rows = [(k * 7 % 407, t) for k, t in enumerate(odd_texts())] + [(None, "no id"), (5000, None), (3, "again")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), ranks.replace(".tiktoken", ".json"), f"{tmp_out}/tokens")
    got = read_tokens(spark, f"{tmp_out}/tokens").orderBy("start").collect()
    with open(ranks, "rb") as f:
        library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ByteBPE(f.read()).ranks, special_tokens={})
    assert sorted((repr(r.doc_id), list(r.token_ids)) for r in got) == sorted((repr(i), library.encode_ordinary(t or "") + [0]) for i, t in rows)
    ids = [r.doc_id for r in got if r.doc_id is not None]
    assert ids == sorted(ids)
    at = 0
    for r in got:
        assert (r.start, r.n_tokens) == (at, len(r.token_ids))
        at += r.n_tokens


def test_archive_round_trip(spark, tmp_out):
    pages = [(1, "http://a.org/x y\n", "<p>one</p>"), (2, "http://b.org", "<p>one</p>"), (3, None, None), (4, "u", ""), (None, "n", "<p>one</p>"),
             (5, "http://long.org", "é\r\n\r\n" * 50_000), (6, "http://c.org", "WARC/1.1\r\n\r\n"), (2, "http://b.org", "<p>one</p>")]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_out}/warc", file_bytes=300)
    got = read_archive(spark, f"{tmp_out}/warc").collect()
    first = {"<p>one</p>": 1, "": 3}

    def want(page, html):
        raw = (html or "").encode()
        to = first.get(html or "", page)
        kind, to = ("response", None) if to == page else ("revisit", to)
        return page, kind, to, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), raw if kind == "response" else b""

    key = lambda rows: sorted(map(repr, rows))
    assert key((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in got) == key(want(p, h) for p, _, h in pages)
    assert not [f for f in os.listdir(f"{tmp_out}/warc") if f.endswith(".tmp")]


def test_equal_pages_give_equal_files(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(warc, "PART_BYTES", 20_000)
    pages = [(k, f"http://a.org/{k}", f"<p>{k % 70} " + "x" * (k % 90) * 10) for k in range(600)] + [(None, "u", "none")]
    files = []
    for n, rows in enumerate((pages, pages[::-1])):
        df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3 + 4 * n)
        write_archive(df, f"{tmp_out}/{n}", file_bytes=4000)
        files.append({f: open(f"{tmp_out}/{n}/{f}", "rb").read() for f in os.listdir(f"{tmp_out}/{n}") if f.endswith(".warc.gz")})
    assert len(files[0]) > 10 and files[0] == files[1]
    assert read_archive(spark, f"{tmp_out}/1").count() == len(pages)


def test_empty_archive(spark, tmp_out):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_out}/warc")
    assert read_archive(spark, f"{tmp_out}/warc").count() == 0


def test_url_rules_reach_aliases(spark):
    canonical = '<head><LINK href="{}" rel=canonical></head>'
    pages = [
        (1, "http://Shop.Example.COM/de/1?x#y", None, "example.com/de/", "block"),
        (2, "https://mirror.info/1", canonical.format("https://shop.example.com/de/1?x"), None, "block"),
        (3, "http://mirror.info/2", '<meta http-equiv="refresh" content="0; url=/1">', None, "block"),
        (4, "http://a.example.net/en/", None, "example.net/en/", "allow"),
        (5, "http://a.example.net/fr/", canonical.format("http://a.example.net/en/"), "net/", "block"),
        (6, "http://both.info/", canonical.format("http://a.example.net/en/"), None, "allow"),
        (7, "http://a.net", None, None, "allow"), (8, None, None, None, "allow"), (9, "no scheme", "x", None, "allow"),
        (10, "http://notexample.com/de/", None, None, "allow"),
    ]
    got = judge_urls(spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in got) == [(p[0], p[3], p[4]) for p in pages]
    assert {r.page_id: (r.host, r.path) for r in got}[1] == ("shop.example.com", "/de/1")


def test_links_with_character_references(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://example.com/de/?a=1&b=2", None), (2, "http://m.info/1", link.format("http://example.com/de/?a=1&amp;b=2")),
             (3, "http://m.info/2?x&y", None), (4, "http://example.com/de/3", link.format("http://m.info/2?x&#38;y"))]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in got} == dict.fromkeys([1, 2, 3, 4], "block")
    decoded = {"?a&copy=1&copy;&copy": "?a&copy=1©©", "&#x26;&#38&amp;amp;": "&&&amp;", "&notit;&nosuch;&": "&notit;&nosuch;&"}
    assert {k: without_references(k) for k in decoded} == decoded


def test_repeated_ids_take_one_place(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((12, 8)) * 0.01 + 1
    rows = [(k, (c + rng.standard_normal(8) * 1e-4).tolist()) for k, c in enumerate(centres) for _ in range(9)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    got = nearest(df, df.where("vec_id = 0").limit(1), k=10, success=1.0).orderBy("rank").collect()
    q = np.array(next(r.vector for r in df.where("vec_id = 0").limit(1).collect()))
    apart = {}
    for r in df.where("vec_id <> 0").collect():
        apart[r.vec_id] = min(apart.get(r.vec_id, np.inf), float(np.sqrt(((np.array(r.vector) - q) ** 2).sum())))
    assert [r.vec_id for r in got] == sorted(apart, key=apart.get)[:10]


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(6)
    vectors = [(k, rng.standard_normal(8).tolist()) for k in range(300)] + [(400 + k, [1.0] * 8) for k in range(40)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0]), (904, [None] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, vector array<double>")
    got = nearest(df, df.where("vec_id % 20 = 0 or vec_id > 899"), k=5).collect()
    x, ids = np.array([v for _, v in vectors], np.float32).astype(float), np.array([i for i, _ in vectors])
    hits = total = 0
    for q in ids[ids % 20 == 0]:
        apart = np.sqrt(((x - x[ids == q]) ** 2).sum(axis=1))
        apart[ids == q] = np.inf
        best = ids[np.lexsort((ids, apart))[:5]]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5] and all(m[2] == pytest.approx(apart[ids == m[1]][0]) for m in mine)
        if q >= 400:
            assert [m[1] for m in mine] == best.tolist()
        hits, total = hits + len({m[1] for m in mine} & set(best)), total + 5
    assert hits >= 0.9 * total
    assert {r.query_id for r in got} <= set(ids.tolist())
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_small_and_empty_surroundings(spark, monkeypatch):
    rng = np.random.default_rng(2)
    few = spark.createDataFrame([(k, rng.standard_normal(8).tolist()) for k in range(8)], "vec_id long, vector array<float>")
    assert nearest(few, few).groupBy("query_id").count().where("count = 7").count() == 8
    # Far from all others, so its own buckets are empty.
    monkeypatch.setattr(search, "BLOCK", 40)
    rows = [(k, rng.standard_normal(8).tolist()) for k in range(400)] + [(1000, [60.0] * 8), (1001, [-60.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    got = nearest(df, df.where("vec_id >= 1000 or vec_id % 50 = 0"), k=10)
    assert got.groupBy("query_id").count().where("count = 10").count() == 10
    x = np.array([v for _, v in rows[:400]], np.float32).astype(float)
    near = [r.vec_id for r in got.where("query_id = 1000").orderBy("rank").collect()]
    assert near == np.argsort(((x - 60) ** 2).sum(axis=1))[:10].tolist()


def test_recall_on_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    x, ids = np.array(rows.embedding.tolist(), float), rows.vec_id.to_numpy()
    found = nearest_embeddings(spark, folder).groupBy("query_id").agg(F.collect_set("vec_id").alias("near")).collect()
    hits = 0
    for r in found:
        apart = ((x - x[ids == r.query_id]) ** 2).sum(axis=1)
        hits += len(set(ids[np.argsort(apart)[1:11]]) & set(r.near))
    assert hits >= 0.9 * 10 * len(found)


def test_pipeline_runs_on_odd_tables(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    assert 500 < out.count() < 1500 and out.where("n_tokens < 10").count() == 0
