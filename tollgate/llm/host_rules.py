"""Quality rules on documents and on the hosts they come from.

Each document is measured and held against fixed rules. How often a host's
documents fail is then judged over all of them: its failure rate is shrunk
towards the rate of all hosts by a beta prior fitted to the spread between
hosts, so a host with few documents isn't condemned by one of them. Documents of
a host that mostly delivers failures go, also those that pass by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.stored import stored
from tollgate.llm.text_columns import WORD, let, whole

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: A host goes when its shrunk failure rate is above this.
MOST_FAILURES = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _covered(starts: Column) -> Column:
    """How many words the windows beginning at the sorted ``starts`` cover."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
        lambda done, at: F.struct(
            (done["total"] + F.least(F.lit(WINDOW), at - done["last"])).alias("total"), at.alias("last")
        ),
        lambda done: done["total"],
    )


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that the text holds twice or more."""
    windows = F.when(
        F.size(words) > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
    )

    def in_repeats(prints: Column) -> Column:
        placed = F.array_sort(F.transform(prints, lambda p, i: F.struct(p.alias("p"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            twice = F.filter(
                s, lambda x, k: F.coalesce((x["p"] == F.get(s, k - 1)["p"]) | (x["p"] == F.get(s, k + 1)["p"]),
                                           x["p"] == F.get(s, k - 1)["p"], x["p"] == F.get(s, k + 1)["p"], F.lit(False)))
            return _covered(F.array_sort(F.transform(twice, lambda x: x["i"])))

        return F.when(F.size(F.array_distinct(prints)) < F.size(prints), let(placed, repeated))

    return F.coalesce(let(windows, in_repeats), F.lit(0))


def _measures(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    return let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def with_measures(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with a struct of the five measures and base_failed: fewer than
    ten words, or over a fifth of them inside repeated windows."""

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
        return m.withField("base_failed", failed)

    # One expression, so that a filter on the verdict measures each text once.
    return docs.withColumn(into, let(_measures(whole(text)), judged))


def host_verdicts(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """(host, documents, failures, rate, rejected) from one row per document.

    The beta prior's mean is the failure rate over all documents; its weight
    comes from how far hosts differ beyond what chance explains, and is between
    1 and 10,000 documents. Documents without a host count as one host.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col(failed)).alias("failures")
    )
    hosts = stored(hosts, "hosts")
    n, k = F.col("documents"), F.col("failures")
    mean = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"))
    spread = hosts.crossJoin(mean).agg(
        F.first("mean").alias("mean"),
        (F.sum(n * F.pow(k / n - F.col("mean"), 2)) / F.sum(n)).alias("seen"),
        (F.count(n) / F.sum(n)).alias("per_document"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    weight = F.coalesce(chance / F.greatest(F.col("seen") - chance * F.col("per_document"), F.lit(1e-12)) - 1, F.lit(1.0))
    prior = spread.select("mean", F.least(F.greatest(weight, F.lit(1.0)), F.lit(1e4)).alias("weight"))
    rate = (k + F.col("mean") * F.col("weight")) / (n + F.col("weight"))
    return stored(
        hosts.crossJoin(prior).select("host", n, k, rate.alias("rate"), (rate > MOST_FAILURES).alias("rejected")), "verdicts"
    )


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """One row per document: doc_id, the measures, base_failed and kept.

    A null text has no words and fails. Repeated rows are judged one by one.
    """
    narrow = with_measures(docs.select("doc_id", F.col(host).alias("host"), F.col(text).alias("text")))
    narrow = stored(narrow.select("doc_id", "host", "measures.*"), "measures")
    rejected = host_verdicts(narrow, "host", "base_failed").select(F.col("host").alias("of"), "rejected")
    return narrow.join(rejected, F.col("host").eqNullSafe(F.col("of")), "left").select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False))).alias("kept")
    )


def good_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns only."""
    own = [F.col(f"row.`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows = rows.withColumn("text", F.col(f"row.`{text}`")).withColumn("host", F.col(f"row.`{host}`"))
    # Stored, so that the hosts' verdicts and the filter don't measure texts again.
    measured = stored(with_measures(rows).select("row", "host", F.col("measures.base_failed").alias("failed")), "measured")
    rejected = host_verdicts(measured, "host", "failed").where("rejected").select(F.col("host").alias("of"))
    passed = measured.where(~F.col("failed")).select("row", "host")
    return passed.join(rejected, F.col("host").eqNullSafe(F.col("of")), "left_anti").select(*own)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
