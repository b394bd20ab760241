"""WARC archives of web pages: one gzip member per record.

The writer stores a payload once: later records with an equal payload are
revisits that name the first. The reader goes through an archive from front to
back, inflates it piece by piece, frames each record by its content length and
checks its digest.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.common import binary_column, file_system, read_table, write_file
from beepframe.session import checkpointed, work_dir

#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 100
PIECE, BATCH_BYTES = 1 << 16, 8 << 20
DATE = "2000-01-01T00:00:00Z"


def _member(record: bytes, level: int = 4) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit with the response's headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if c > " " else "%%%02X" % ord(c) for c in url or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _members(file: BinaryIO) -> Iterator[bytes]:
    """The inflated gzip members of a file, one at a time."""
    rest = b""
    while rest or (rest := file.read(PIECE)):
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not rest and not (rest := file.read(PIECE)):
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(rest))
            rest = inflate.unused_data
        yield b"".join(parts)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _number(urn: str) -> int | None:
    digits = urn.strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def read_records(file: BinaryIO) -> Iterator[dict]:
    """The records of an archive; raises ValueError where framing or a digest is wrong."""
    for record in _members(file):
        head, _, rest = record.partition(b"\r\n\r\n")
        named = _headers(head)
        length = int(named["content-length"])
        block, tail = rest[:length], rest[length:]
        if tail != b"\r\n\r\n":
            raise ValueError(f"{named['warc-record-id']}: its content length is wrong")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, kind = named["warc-payload-digest"].removeprefix("sha256:"), named["warc-type"]
        size = int(_headers(http)["content-length"])
        if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"{named['warc-record-id']}: its payload doesn't match its digest")
        yield {
            "page_id": _number(named["warc-record-id"]),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": kind,
            "refers_to": _number(named["warc-refers-to"]) if kind == "revisit" else None,
            "url": named["warc-target-uri"],
            "payload": payload if kind == "response" else None,
        }


def write_archives(pages: DataFrame, folder: str) -> list[str]:
    """Write ``pages(page_id, url, html)`` to archives in ``folder``; returns their paths.

    A null html is an empty payload. Of equal payloads of 100 bytes or more the
    one with the smallest page_id is the response; a payload whose ids are all
    null, and rows repeating the response's id, are responses too. Other columns
    are ignored.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    # stored first, so that the join can split the pages of a frequent payload
    firsts = checkpointed(
        payloads.where(F.length("payload") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first"),
        "first-payloads",
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        task = TaskContext.get()
        path = f"{folder}/{task.partitionId():06d}.warc.gz"

        def body(out) -> None:
            batch = first
            while batch is not None:
                for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(_member(record_bytes(page_id, url, payload, digest, refers_to)))
                batch = next(batches, None)

        write_file(path, task.taskAttemptId(), body)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    placed = payloads.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    return sorted(r["path"] for r in placed.mapInArrow(write, "path string").collect())


def read_archives(spark: SparkSession, paths: list[str], payloads: bool = True) -> DataFrame:
    """One row per record of the archives, in parallel by archive."""
    fields = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string()}

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        arrays = [pa.array([r[k] for r in rows], t) for k, t in fields.items()]
        kept = [binary_column([r["payload"] for r in rows])] if payloads else []
        return pa.RecordBatch.from_arrays(arrays + kept, names=[*fields, *["payload"] * payloads])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, name = file_system(path)
                with fs.open_input_stream(name, compression=None) as file:
                    rows, size = [], 0
                    for record in read_records(file):
                        rows.append(record)
                        size += 500 + len(record["payload"] or b"") * payloads
                        if size > BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartitionByRange(max(1, len(paths)), "path")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return listed.mapInArrow(read, schema + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then read the archives back and report each record."""
    paths = write_archives(read_table(spark, root, "pages"), work_dir(spark, "warc"))
    return read_archives(spark, paths, payloads=False).drop("url")
