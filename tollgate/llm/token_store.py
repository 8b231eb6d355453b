"""Tokenised corpora as Parquet files that can be read in part.

Documents lie in id order, one row each: where its ids begin in its file, how
many they are, and the ids as a list column. Small row groups and pages with
min/max indexes let a reader fetch some documents, or only lengths, without
reading the rest. Numbers are delta or dictionary encoded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.llm.pieces import PieceEncoder, in_chunks
from tollgate.llm.text_columns import whole
from tollgate.session import job_dir

#: Documents end with this id.
END = 0
ROW_GROUP_BYTES = 16 << 20
PAGE_ROWS = 1000

_ROWS = "doc_id long, part int, start long, n_tokens long, token_ids array<int>"


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> PieceEncoder:
    """Built once per worker process; encodes in the task's own thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceEncoder(encode)


def _with_end(ids: pa.ListArray) -> pa.ListArray:
    """Each list with the end id behind it."""
    offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy()
    ended = np.insert(values, offsets[1:], np.int32(END)) if len(ids) else values
    return pa.ListArray.from_arrays(pa.array((offsets + np.arange(len(offsets))).astype(np.int32)), pa.array(ended))


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) and write them to ``path``
    in ascending doc_id order, null ids first; a null text has only the end id.

    Rows with the same id are ordered by their text's hash. A text that spells a
    special token is ordinary text.
    """
    with open(tokenizer_path, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = _encoder(tokenizer.value), 0
        for batch in batches:
            at = 0
            for some in in_chunks(batch["text"]):
                ids = _with_end(encoder.encode_texts(some))
                offsets = ids.offsets.to_numpy().astype(np.int64)
                rows = batch.slice(at, len(some))
                at += len(some)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["part"], pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)), ids],
                    names=["doc_id", "part", "start", "n_tokens", "token_ids"],
                )
                start += int(offsets[-1])

    texts = docs.select(F.col("doc_id").cast("long"), whole("text").alias("text"))
    texts = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    (
        texts.withColumn("part", F.spark_partition_id()).mapInArrow(run, _ROWS)
        .write.option("parquet.writer.version", "v2").option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids), with ``start`` counted over all files.

    Only the columns that are used are read: a select of doc_id and n_tokens
    leaves the ids alone. One row per file is broadcast.
    """
    rows = spark.read.schema(_ROWS).parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "token_ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["token_ids"]
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
        sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["start"], batch["n_tokens"], sums], names=["doc_id", "start", "n_tokens", "ids_crc32"]
        )


def stored_token_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return where each
    document's ids lie with their checksum."""
    path = job_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, path)
    return read_tokens(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
