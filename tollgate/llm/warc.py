"""Web archives written by many tasks and read back.

Pages are range-sorted by id, and ranges follow from the ids alone, so that equal
input gives equal files. Each task writes its range to files of limited compressed size, one gzip member per record,
under a temporary name that is its own. A manifest of the finished files is stored,
the files get their names, and only then is the manifest of the archive written: a
reader sees what it lists, so a lost or repeated task leaves nothing to be read.
A page whose payload an earlier one has is stored as a revisit of that page.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.stored import stored
from tollgate.session import job_dir

#: A file is closed once it has this many compressed bytes.
FILE_BYTES = 256 << 20
#: Payload bytes that one task writes, roughly, and tasks at most.
PART_BYTES = 64 << 20
MOST_PARTS = 20_000
#: Date of all records, so that files don't depend on when they were written.
DATE = "1970-01-01T00:00:00Z"
LEVEL = 4

_FILES = "name string, temporary string, records long, bytes long"
_PAGES = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _uri(page: int | None) -> str:
    return f"<urn:x-page:{'none' if page is None else page}>"


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:x-page:").removesuffix(">")
    return None if number in ("", "none") else int(number)


def _member(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in [*fields, ("Content-Length", str(len(block)))] if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
    squeeze = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return squeeze.compress(head + block + b"\r\n\r\n") + squeeze.flush()


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _member([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _uri(page)),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", None if url is None else _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("WARC-Refers-To", _uri(refers_to) if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
    ], http.encode() + (b"" if revisit else payload))


def _written(batches: Iterator[pa.RecordBatch], path: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Write one task's rows; a row without payload says that the next pages with
    its id and digest revisit another."""
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    task = TaskContext.get()
    out, files, revisit, begun = None, [], None, None

    def close() -> None:
        nonlocal out
        out.close()
        out = None

    for batch in batches:
        for part, page, print_, is_page, refers_to, url, html in zip(*(c.to_pylist() for c in batch.columns)):
            if part != begun:
                if out is not None:
                    close()
                begun, rolled = part, 0
            if not is_page:
                revisit = (page, print_, refers_to)
                continue
            if out is None:
                name = f"pages-{part:06d}-{rolled:05d}.warc.gz"
                rolled += 1
                files.append([name, f"{name}.{task.taskAttemptId()}.tmp", 0, 0])
                out = store.open_output_stream(f"{folder}/{files[-1][1]}", compression=None)
                about = f"format: WARC File Format 1.1\r\nfilename: {name}\r\n".encode()
                files[-1][3] += out.write(_member([
                    ("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:x-file:{name}>"), ("WARC-Date", DATE),
                    ("Content-Type", "application/warc-fields"),
                ], about))
            again = revisit is not None and revisit[:2] == (page, print_)
            files[-1][3] += out.write(_record(page, url, html or b"", revisit[2] if again else None, again))
            files[-1][2] += 1
            if files[-1][3] >= file_bytes:
                close()
    if out is not None:
        close()
    yield pa.RecordBatch.from_pydict(
        {k: pa.array([f[i] for f in files], t) for i, (k, t) in enumerate(
            [("name", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])}
    )


def _named(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Give finished files their names; a repeated task finds some done."""
    store, folder = fs.FileSystem.from_uri(path)
    for batch in batches:
        for name, temporary in zip(batch["name"].to_pylist(), batch["temporary"].to_pylist()):
            if store.get_file_info(f"{folder}/{temporary}").type != fs.FileType.NotFound:
                store.move(f"{folder}/{temporary}", f"{folder}/{name}")
        yield batch


def _limits(pages: DataFrame) -> list[int]:
    """Page ids that cut ``pages`` into parts of about PART_BYTES. They follow from the
    ids with the smallest hashes, so equal pages are cut alike, in whatever order they
    come."""
    parts = min(-(-(pages.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES), MOST_PARTS)
    if parts < 2:
        return []
    drawn = pages.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(10 * MOST_PARTS)
    ids = sorted(r[0] for r in drawn.collect())
    return sorted({ids[len(ids) * k // parts] for k in range(1, parts)}) if ids else []


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) to WARC files under the new folder ``path``.

    A null html is an empty payload. Of pages with equal payloads of
    ``least_bytes`` or more, the one with the smallest page_id is a response, the
    others revisit it; rows that share that id are all responses. A page without
    id revisits one that has an id. Equal pages give equal files.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).withColumn("print", F.sha1("html"))
    prints = stored(rows.select("page_id", "print", F.octet_length("html").alias("bytes")), "prints")
    large = prints.where(F.col("bytes") >= least_bytes).drop("bytes")
    shared = large.groupBy("print").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = large.join(shared, "print").where("first is not null and not (page_id <=> first)").distinct()
    rows = rows.select("page_id", "print", F.lit(True).alias("is_page"), F.lit(None).cast("long").alias("refers_to"), "url", "html")
    again = again.select("page_id", "print", F.lit(False), "first", F.lit(None).cast("string"), F.lit(None).cast("binary"))
    # One exchange brings each page and the note that it is a revisit together.
    order = ["part", "page_id", "print", "is_page", "url"]
    limits = _limits(prints)
    first = np.iinfo(np.int64).min

    @F.arrow_udf("int")
    def part(page: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, page.fill_null(first).to_numpy(), side="right").astype(np.int32))

    ranged = rows.union(again).select(part("page_id").alias("part"), "*").repartition(len(limits) + 1, "part").sortWithinPartitions(*order)
    files = stored(ranged.mapInArrow(lambda b: _written(b, path, file_bytes), _FILES), "files")
    files.mapInArrow(lambda b: _named(b, path), _FILES).drop("temporary").write.parquet(f"{path}/manifest")


def _members(source) -> Iterator[bytes]:
    """The records of a file, one at a time."""
    opened, parts, data = zlib.decompressobj(31), [], source.read(1 << 20)
    while data:
        parts.append(opened.decompress(data))
        data = opened.unused_data
        if opened.eof:
            yield b"".join(parts)
            opened, parts = zlib.decompressobj(31), []
        data = data or source.read(1 << 20)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _read(batches: Iterator[pa.RecordBatch], path: str, payloads: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    store, folder = fs.FileSystem.from_uri(path)
    for batch in batches:
        for name in batch["name"].to_pylist():
            rows, held = [], 0
            with store.open_input_stream(f"{folder}/{name}", compression=None) as source:
                for record in _members(source):
                    head, _, block = record.partition(b"\r\n\r\n")
                    warc = _fields(head)
                    if warc["WARC-Type"] == "warcinfo":
                        continue
                    http, _, payload = block[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if warc["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{name}: {warc['WARC-Record-ID']} does not match its digest")
                    row = (_page(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc["WARC-Type"],
                           _page(warc.get("WARC-Refers-To")), int(_fields(http)["Content-Length"]), digest)
                    rows.append((*row, payload) if payloads else row)
                    held += len(payload) if payloads else 1000
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The pages of an archive; digests are checked. A revisit has the size and
    digest of the full payload, and no payload of its own."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())] + [("payload", pa.binary())] * payloads)
    manifest = spark.read.schema("name string, records long, bytes long").parquet(f"{path}/manifest")
    # A given number of partitions keeps adaptive execution from reading all files in one task.
    names = manifest.select("name").repartition(max(1, manifest.count()))
    return names.mapInArrow(lambda b: _read(b, path, payloads, schema), _PAGES + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, and tell what the archive holds of each."""
    path = job_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archive(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
