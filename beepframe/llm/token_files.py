"""Token files: flat unsigned integers plus 64-bit document offsets.

A folder holds numbered shards in ascending document order. Shard ``N`` is
``N.ids`` (every token id of its documents, little-endian, nothing between
them) and ``N.docs`` (document ids and offsets into ``N.ids``, 64-bit, one
offset more than documents). Readers memory-map the shards; a shard's first
token has a place in the whole corpus that is the sum of the earlier shards.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.common import binary_column, file_system, read_table, shuffle_partitions, slices, write_file
from beepframe.llm.tokens import encoder
from beepframe.session import work_dir

#: Bytes of token ids handed on at a time.
BATCH_BYTES = 8 << 20
#: Marks a document without an id in a shard's document list.
NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> list[tuple]:
    """Encode ``docs(doc_id, text)`` into ``folder``; returns (shard, documents, tokens, id width, base) per shard.

    Each document ends with ``end_id``. A null text is empty and gives the end
    id alone; documents with a null id come first; rows that share an id are
    separate documents, ordered by text. Other columns are ignored. An empty
    table writes no shard. Repeated tasks replace a shard with equal content.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, task = encoder(tokenizer), TaskContext.get()
        end, width = np.array([end_id], enc.dtype).tobytes(), enc.dtype.itemsize
        doc_ids, lengths, name = [], [], f"{folder}/{task.partitionId():06d}"

        def body(out) -> None:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = enc.encode(text.as_py() or "")
                    out.write(ids)
                    out.write(end)
                    doc_ids.append(NO_ID if doc_id is None else doc_id)
                    lengths.append(len(ids) // width + 1)

        first = next(batches, None)
        if first is None:
            return
        batches = _chain(first, batches)
        write_file(f"{name}.ids", task.taskAttemptId(), body)
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype="<i8")]).astype("<i8")
        index = np.concatenate([np.array(doc_ids, "<i8"), offsets]).tobytes()
        write_file(f"{name}.docs", task.taskAttemptId(), lambda out: out.write(index))
        yield pa.RecordBatch.from_pydict(
            {"shard": [task.partitionId()], "docs": [len(doc_ids)], "tokens": [int(offsets[-1])], "width": [width]}
        )

    shards = sorted(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "shard bigint, docs bigint, tokens bigint, width bigint")
        .collect()
    )
    bases = np.cumsum([0] + [s["tokens"] for s in shards]).tolist()
    return [(s["shard"], s["docs"], s["tokens"], s["width"], base) for s, base in zip(shards, bases)]


def _chain(first, rest):
    yield first
    yield from rest


def read_token_files(spark: SparkSession, folder: str, shards: list[tuple]) -> DataFrame:
    """One row per document of the shards: doc_id, start (tokens before it), n_tokens and ids.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, name = file_system(f"{folder}/{row['shard']:06d}")
                n, dtype = row["docs"], np.dtype(f"<u{row['width']}")
                with fs.open_input_file(f"{name}.docs") as f:
                    index = np.frombuffer(f.read_buffer(), "<i8")
                doc_ids, offsets = index[:n], index[n:]
                with fs.open_input_file(f"{name}.ids") as f:
                    for a, b in slices(np.diff(offsets) * 4, BATCH_BYTES):
                        at = offsets[a : b + 1] - offsets[a]
                        f.seek(int(offsets[a]) * dtype.itemsize)
                        ids = np.frombuffer(f.read_buffer(int(at[-1]) * dtype.itemsize), dtype).astype("<u4").tobytes()
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(doc_ids[a:b], mask=doc_ids[a:b] == NO_ID),
                                pa.array(offsets[a:b] + row["base"]),
                                pa.array(np.diff(at)),
                                binary_column([ids[4 * s : 4 * e] for s, e in zip(at[:-1].tolist(), at[1:].tolist())]),
                            ],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )

    listed = spark.createDataFrame(shards, "shard long, docs long, tokens long, width long, base long")
    return listed.repartitionByRange(max(1, len(shards)), "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def corpus_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids to token files and report each document as read back.

    Returns doc_id, start, n_tokens and ids_crc32, the checksum of its ids as
    little-endian unsigned 32-bit integers.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_dir(spark, "token-files")
    shards = write_token_files(read_table(spark, root, "documents"), folder, tokenizer, end_id=2)
    return read_token_files(spark, folder, shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
