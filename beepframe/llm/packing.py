"""Packing documents into fixed-length sequences along a space-filling curve.

Each document's hashed token vector is projected to a few dimensions, and its
cell's place on a Hilbert curve becomes a sort key, so documents with similar
vocabulary follow one another. The ordered documents form one long stream that
is cut every ``length`` tokens: no token is lost, and only the last sequence
needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.common import binary_column, read_table, running_total, slices, worker_state
from beepframe.llm.tokens import encoder
from beepframe.session import checkpointed

DIMENSIONS, BITS = 4, 12
BATCH_BYTES = 8 << 20


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of points with integer coordinates below 2**bits.

    ``cells`` is (points, dimensions). Follows the curve from the coarsest level
    to the finest: each level undoes the turns that the curve makes in the
    sub-cubes above it, then the interleaved bits are read as a Gray code.
    """
    x = cells.astype(np.uint64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for d in range(dims):
            inside = (x[d] & bit) != 0
            swap = np.where(inside, np.uint64(0), (x[0] ^ x[d]) & below)
            x[0] ^= np.where(inside, below, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> np.uint64(level)) & np.uint64(1) != 0, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            key = (key << np.uint64(1)) | ((x[d] >> np.uint64(level)) & np.uint64(1))
    return key.astype(np.int64)


def _directions(vocabulary: int) -> np.ndarray:
    """The fixed projection of each token id: hashed, so it needs no training and never changes."""
    return np.random.Generator(np.random.PCG64(7)).standard_normal((vocabulary, DIMENSIONS)).astype(np.float32)


def curve_keys(documents: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """The Hilbert keys of documents' mean projected tokens; a document without tokens lies in the middle."""
    means = np.array([directions.take(ids, 0).sum(0) / max(1, len(ids)) for ids in documents], np.float64).reshape(-1, DIMENSIONS)
    points = np.clip(means * 1.5 + 0.5, 0, 1) * ((1 << BITS) - 1)
    return hilbert_key(points.astype(np.int64))


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 1024) -> DataFrame:
    """Cut ``docs(doc_id, text)`` into pieces of sequences of at most ``length`` tokens.

    One row per piece: doc_id, start (the document's ids before the piece),
    length, doc_tokens (with the end id), sequence_id, offset (place in the
    sequence, without gaps) and ids (little-endian unsigned 32-bit integers).
    Order pieces by sequence_id and offset to write the sequences. A null text
    is empty and gives its end id alone. Rows that share a doc_id, or have none,
    are packed as separate documents. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        directions = worker_state(f"directions:{tokenizer}", lambda: _directions(enc.tokenizer.get_vocab_size()))
        end = np.array([end_id], enc.dtype).tobytes()
        for batch in batches:
            raw = [ids + end for ids in enc.encode_all(batch.column(1))]
            ids = [np.frombuffer(r, enc.dtype) for r in raw]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(curve_keys([i[:-1] for i in ids], directions)),
                    pa.array([len(i) for i in ids], pa.int64()),
                    binary_column(raw),
                ],
                names=["doc_id", "key", "doc_tokens", "raw"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(tokenizer).dtype
        for whole in batches:
            sizes = whole.column("doc_tokens").to_numpy() * 4
            for a, b in slices(sizes, BATCH_BYTES):
                out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
                for doc_id, n, place, raw in zip(*(whole.column(c)[a:b].to_pylist() for c in ("doc_id", "doc_tokens", "place", "raw"))):
                    ids = np.frombuffer(raw, dtype).astype("<u4").tobytes()
                    ends = [*range(length - place % length, n, length), n]
                    for start, stop in zip([0, *ends[:-1]], ends):
                        row = (doc_id, start, stop - start, n, (place + start) // length, (place + start) % length, ids[4 * start : 4 * stop])
                        for column, value in zip(out.values(), row):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [binary_column(v) if k == "ids" else pa.array(v, pa.int64()) for k, v in out.items()], names=list(out)
                )

    encoded = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(encode, "doc_id long, key long, doc_tokens long, raw binary")
        .withColumn("_row", F.monotonically_increasing_id())
    )
    encoded = checkpointed(encoded, "encoded")
    places = running_total(encoded.select("_row", "key", "doc_tokens"), ["key", "_row"], "doc_tokens", "place")
    return (
        encoded.drop("key")
        .join(places.select("_row", "place"), "_row")
        .select("doc_id", "doc_tokens", "place", "raw")
        .mapInArrow(
            cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
        )
    )


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into sequences of 1024 tokens; one row per piece, ids as a checksum."""
    return piece_digests(pack_default(read_table(spark, root, "documents"), tokenizers))


def pack_default(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``pack`` with the 50k byte-level vocabulary of the tokenizer folder."""
    return pack(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
