"""Repeated rows, ids, batches and files.

Whole-content comparisons (is this batch or file a repeat of an earlier one?)
never gather a batch or file into one task. Each is reduced to a fingerprint
by order-independent sums of per-row 64-bit hashes (row position is hashed in
when order matters), candidates are the batches sharing a fingerprint, and
each candidate pair is then confirmed exactly by joining their contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_mask(cols: list[str]) -> Column:
    """Which columns are null, as bits, so that a null and a value never hash
    alike and nulls in different columns stay apart."""
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def _row_hashes(cols: list[str], extra: list[Column] | None = None) -> tuple[Column, Column]:
    extra = extra or []
    vals = [F.col(c) for c in cols] + extra + [_null_mask(cols)]
    h1 = F.xxhash64(*vals)
    h2 = F.xxhash64(F.lit("fingerprint-2"), *vals)
    return h1, h2


def _fingerprints(rows: DataFrame, key: str, cols: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Per ``key``: row count and two wrapping sums of row hashes."""
    h1, h2 = _row_hashes(cols, extra)
    # Sums of 64-bit hashes wrap around; try_add would null them, so the
    # hashes are split into 32-bit halves and summed as decimals instead.
    def halves(h: Column) -> list[Column]:
        return [F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF))]

    parts = halves(h1) + halves(h2)
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("_n"),
        *[F.sum(p.cast("decimal(38,0)")).alias(f"_s{i}") for i, p in enumerate(parts)],
    )


def _first_with_same(fps: DataFrame, key: str, order: list[str]) -> DataFrame:
    """For each key whose fingerprint is shared, the first key (by ``order``)
    with the same fingerprint, when that is another key."""
    sig = ["_n", "_s0", "_s1", "_s2", "_s3"]
    firsts = fps.groupBy(*sig).agg(
        F.min(F.struct(*order, key)).alias("_first"), F.count(F.lit(1)).alias("_members")
    ).where(F.col("_members") > 1)
    j = fps.join(firsts, sig)
    return j.where(F.col(f"_first.{key}") != F.col(key)).select(
        key, F.col(f"_first.{key}").alias("_original"), "_n"
    )


def duplicate_rows(feed: DataFrame, cols: list[str], by: str = "batch_id") -> DataFrame:
    """Per batch: groups of rows equal in all ``cols`` (null equals null)."""
    groups = feed.groupBy(by, *cols).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    return groups.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.sum("_c").cast("bigint").alias("duplicate_rows"),
    ).withColumn("surplus_rows", F.col("duplicate_rows") - F.col("groups"))


def global_id_repeats(feed: DataFrame, key: str = "transaction_id", by: str = "batch_id",
                      order: str = "received_at") -> DataFrame:
    """Ids held by two or more batches, with the first holder and the list."""
    per = (
        feed.where(F.col(key).isNotNull())
        .groupBy(key, by).agg(F.count(F.lit(1)).alias("_rows"), F.min(order).alias("_order"))
    )
    stats = per.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_batches"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.min(F.struct("_order", by)).alias("_first"),
    ).where(F.col("n_batches") >= 2)
    # Lists are gathered only for ids already known to repeat.
    lists = per.join(stats.select(key), key, "left_semi").groupBy(key).agg(
        F.array_sort(F.collect_list(by)).alias("batches")
    )
    return stats.join(lists, key).select(
        key, "n_batches", "n_rows", F.col(f"_first.{by}").alias("first_batch"), "batches"
    )


def _confirm(pairs: DataFrame, content: DataFrame, key: str, match_cols: list[str]) -> DataFrame:
    """Keep candidate pairs (key, _original) whose contents are exactly equal.
    ``content`` holds distinct (key, match_cols..., _c) rows with counts."""
    p = pairs.select(F.col(key).alias("_k"), F.col("_original").alias("_o"))
    # Only candidates and their originals are ever compared.
    left = content.join(p.select(F.col("_k").alias(key)), key, "left_semi") \
        .select(F.col(key).alias("_k"), *match_cols, F.col("_c").alias("_cl"))
    right = content.join(p.select(F.col("_o").alias(key)).distinct(), key, "left_semi") \
        .select(F.col(key).alias("_o"), *[F.col(c).alias(f"_r_{c}") for c in match_cols], F.col("_c").alias("_cr"))
    lp = left.join(p, "_k")
    cond = [F.col("_o") == F.col("_o2")] + [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in match_cols]
    matched = lp.join(right.withColumnRenamed("_o", "_o2"), cond).where(F.col("_cl") == F.col("_cr"))
    per_pair = matched.groupBy("_k", "_o").agg(F.count(F.lit(1)).alias("_m"))
    distinct_k = content.groupBy(key).agg(F.count(F.lit(1)).alias("_dk"))
    distinct_o = distinct_k.select(F.col(key).alias("_o"), F.col("_dk").alias("_do"))
    return (
        per_pair.join(distinct_k.withColumnRenamed(key, "_k"), "_k")
        .join(distinct_o, "_o")
        .where((F.col("_m") == F.col("_dk")) & (F.col("_m") == F.col("_do")))
        .select(F.col("_k").alias(key), F.col("_o").alias("_original"))
    )


def redelivered_batches(feed: DataFrame, cols: list[str], by: str = "batch_id",
                        order: str = "received_at") -> DataFrame:
    """Batches whose multiset of rows equals an earlier batch's."""
    fps = _fingerprints(feed, by, cols).join(
        feed.groupBy(by).agg(F.min(order).alias(order)), by
    )
    cand = _first_with_same(fps, by, [order])
    content = feed.groupBy(by, *cols).agg(F.count(F.lit(1)).alias("_c"))
    ok = _confirm(cand, content, by, cols)
    return cand.join(ok, [by, "_original"]).select(
        by, F.col("_original").alias("original_batch"), F.col("_n").alias("n_rows")
    )


def duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files (zero-byte ones ignored) whose ordered lines equal an earlier
    file's, whatever their names, folders and extensions."""
    nonempty = files.where(F.col("byte_size") > 0).select("file_name", "delivered_at")
    ls = lines.join(nonempty.select("file_name"), "file_name", "left_semi")
    fps = _fingerprints(ls, "file_name", ["line"], extra=[F.col("line_no")]).join(nonempty, "file_name")
    cand = _first_with_same(fps, "file_name", ["delivered_at"])
    content = ls.select("file_name", "line_no", "line", F.lit(1).alias("_c"))
    ok = _confirm(cand, content, "file_name", ["line_no", "line"])
    return cand.join(ok, ["file_name", "_original"]).select(
        "file_name", F.col("_original").alias("original_file"), F.col("_n").alias("n_lines")
    )
