"""Secrets in texts: passwords and tokens that are assigned, access keys, long
hexadecimal strings, and other strings that look random.

The first three kinds are patterns. For the last, two character Markov models
are compared: one of random strings, trained on secrets that the patterns found
anywhere, and one of ordinary identifiers, trained on the other words of some
texts and on names put together from them. A word is a secret when the first
explains it far better.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.text_columns import let, whole

KINDS = ["assign", "access", "hex", "random"]
#: Letters of the key words count in either case.
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
SHORTEST_VALUE = 8
#: Words that may be random strings: with a letter and a digit, 16 characters or more.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{4,}"
#: Documents whose ordinary identifiers a Markov model is trained on, at most.
SAMPLE = 5000
#: Secrets found by pattern that the other one is trained on, at most.
FOUND = 20_000
#: Least log-likelihood ratio: a random string is e**12 times likelier.
LEAST_RATIO = 12.0

#: Weight of a character's own frequency beside the counts of what follows another.
BACK_OFF = 5.0

_FIRST, _CODES = 32, 95  # printable ASCII


def _matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Every leftmost match as (start, order, end, value), counted in code points.

    The text between matches gives their places: split and extract walk over the
    same matches.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,order:int,end:int,value:string>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.length(x["match"])
        one = F.struct(start.alias("start"), F.lit(kind).alias("order"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], one).alias("spans"))

    walked = F.aggregate(
        F.filter(found, lambda x: x["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"],
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(none)


def _by_pattern(text: Column) -> Column:
    assigned = F.filter(_matches(text, ASSIGN, 0, 2), lambda x: F.length(x["value"]) >= SHORTEST_VALUE)
    return F.array_sort(F.concat(assigned, _matches(text, ACCESS, 1), _matches(text, HEX, 2)))


def letter_pairs(words: DataFrame) -> DataFrame:
    """Counts of following printable characters, (pair, n), over a column word."""
    code = lambda at: F.ascii(F.substr("word", at, F.lit(1))) - _FIRST
    pairs = words.where(F.length("word") > 1).select("word", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("i"))
    return pairs.groupBy((code(F.col("i")) * _CODES + code(F.col("i") + 1)).alias("pair")).agg(F.count("i").alias("n"))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of printable characters, from labelled
    ``samples``: word, is_random. A character that seldom or never follows another
    counts by how common it is in its class. All ratios are 0 when a label has no
    sample. At most 2 * 95 * 95 counts are collected.
    """
    logs = {}
    for label in (True, False):
        pairs = {r["pair"]: r["n"] for r in letter_pairs(samples.where(F.col("is_random") == label)).collect()}
        if not pairs:
            return [0.0] * (_CODES * _CODES)
        first, second = [0] * _CODES, [0.5] * _CODES
        for pair, n in pairs.items():
            first[pair // _CODES] += n
            second[pair % _CODES] += n
        logs[label] = [
            math.log((pairs.get(a * _CODES + b, 0) + BACK_OFF * second[b] / sum(second)) / (first[a] + BACK_OFF))
            for a in range(_CODES) for b in range(_CODES)
        ]
    return [a - b for a, b in zip(logs[True], logs[False])]


def _names(words: Column) -> Column:
    """Names as people make them, from neighbouring words and a number:
    ``first_second_12``, ``first-second-12``, ``firstSecond12`` and ``first/second/12``."""

    def name(word: Column, i: Column) -> Column:
        after, number = F.coalesce(F.get(words, i + 1), F.lit("")), F.pmod(F.hash(word), F.lit(10_000))
        joint = F.get(F.array(*map(F.lit, ["_", "-", "", "/"])), i % 4)
        return F.concat(word, joint, F.when(joint == "", F.initcap(after)).otherwise(after), joint, number.cast("string"))

    return F.transform(words, name)


def sample_words(docs: DataFrame, most: int = SAMPLE, most_found: int = FOUND) -> DataFrame:
    """Labelled words. Random are values that the patterns found, ``most_found`` of
    those in all documents, as secrets may be rare. Not random are the other
    identifiers of the ``most`` documents whose ids hash lowest, and names made of
    them: texts hold few such names, but code and logs are full of them."""
    found = docs.select("doc_id", F.explode(_by_pattern(whole("text"))).alias("s")).select("doc_id", F.col("s.value").alias("word"))
    random = found.orderBy(F.xxhash64("doc_id", "word"), "doc_id", "word").limit(most_found).select("word")
    ids = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", whole("text").alias("text")).join(ids, "doc_id", "left_semi")
    rest = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), ACCESS, " "), HEX, " ")
    words = F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))
    plain = texts.select(F.explode(let(words, lambda w: F.concat(w, _names(w)))).alias("word"))
    return random.withColumn("is_random", F.lit(True)).union(plain.withColumn("is_random", F.lit(False)))


def _looks_random(word: Column, ratios: Column) -> Column:
    code = lambda at: F.ascii(F.substr(word, at, F.lit(1))) - _FIRST
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(word) - 1), F.lit(0.0),
        lambda done, i: done + F.get(ratios, code(i) * _CODES + code(i + 1)),
    )
    return total >= LEAST_RATIO


def find_secrets(docs: DataFrame, ratios: list[float], into: str = "secrets") -> DataFrame:
    """``docs``, which has text, with an array of spans (start, order, end,
    value), sorted; order is the kind's place in KINDS. A random string that
    overlaps a pattern's match is left out. A null text has no spans."""
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")

    def both(base: Column) -> Column:
        more = F.filter(
            _matches(whole("text"), CANDIDATE, 3),
            lambda x: ~F.exists(base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
            & _looks_random(x["value"], table),
        )
        return F.array_sort(F.concat(base, more))

    return docs.withColumn(into, let(_by_pattern(whole("text")), both))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced; a span inside an earlier one goes with it."""

    def cut(done: Column, s: Column) -> Column:
        upto = F.concat(done["out"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(
            F.when(s["start"] >= done["at"], upto).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        )

    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    cleaned = F.aggregate(spans, begin, cut, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in text marked out and n_chars brought up to date."""
    found = find_secrets(docs, train_ratios(sample_words(docs)), "secrets found here")
    found = found.withColumn("text", redact(F.col("text"), F.col("secrets found here"))).drop("secrets found here")
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans as
    ``kind:start:end``, with a digest of those found by pattern."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train_ratios(sample_words(docs))).select("doc_id", "secrets")
    names = F.array(*map(F.lit, KINDS))
    told = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["order"]), s["start"], s["end"])), ","
    )
    count = lambda k: F.size(F.filter("secrets", lambda s: s["order"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select(
        "doc_id", count(0), count(1), count(2),
        F.sha2(told(F.filter("secrets", lambda s: s["order"] < 3)), 256).alias("base_sha256"),
        told(F.col("secrets")).alias("spans"), count(3),
    )
