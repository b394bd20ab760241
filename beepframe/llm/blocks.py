"""Vectors of whole numbers in blocks, and scans in which every query block meets every stored block.

A block is one row whose binary columns hold NumPy arrays with their shape and type. A scan
sends a query block once to each run of stored blocks, so a task keeps what it found so far
and can leave out more of the blocks that follow.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beepframe.llm.common import shuffle_partitions
from beepframe.session import checkpointed

#: Rows of a stored block, and most stored blocks that one task scans for a query block.
BLOCK_ROWS, RUN = 8192, 16
#: Marks a place that no row has taken; smaller than any score.
NONE = -(1 << 62)


def whole_numbers(vectors: DataFrame, scale: int, *also: str) -> DataFrame:
    """(vec_id, codes, ``also``) with floor(``scale`` * x) for each component x.

    Rows without an id, null or empty vectors, and those with null, infinite or
    undefined components are left out. Scores and squared distances must fit 64
    bits: a component too large for that fails the job with a message.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    most = F.sqrt(F.lit(2.0**60) / F.size("codes"))
    fits = F.forall("codes", lambda c: (c <= most) & (c >= -most))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
        .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("codes"), *also)
        .withColumn("codes", F.when(fits, F.col("codes")).otherwise(F.raise_error(F.lit("a component is too large for 64-bit scores"))))
    )


def saved(array: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, array)
    return out.getvalue()


def loaded(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, binary columns as arrays."""
    for i in range(batch.num_rows):
        row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
        yield {name: np.load(io.BytesIO(v)) if isinstance(v, bytes) else v for name, v in row.items()}


def _smallest(x: np.ndarray) -> np.ndarray:
    most = int(np.abs(x).max(initial=0))
    return x.astype(next(t for t in (np.int8, np.int16, np.int32, np.int64) if most <= np.iinfo(t).max))


def in_blocks(rows: DataFrame, encode: Callable[[np.ndarray], dict] | None = None, more: str = "") -> DataFrame:
    """Store ``rows`` as blocks of about ``BLOCK_ROWS`` vectors of one length.

    Rows hold vec_id, codes and any further whole numbers, or lists of equal
    length. ``encode`` gives further arrays for a block's vectors, named in
    ``more``. ``place`` numbers the blocks; a few may share a number.
    """
    names = ["ids", "codes", *rows.columns[2:]]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            starts = np.cumsum(lengths) - lengths
            for dim in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == dim)
                x = batch.column(1).flatten().to_numpy()[starts[own][:, None] + np.arange(dim)]
                arrays = {"ids": batch.column(0).to_numpy()[own], "codes": _smallest(x)}
                for at, name in enumerate(names[2:], 2):
                    column = batch.column(at)
                    values = column.flatten() if pa.types.is_list(column.type) else column
                    arrays[name] = values.to_numpy().reshape(len(lengths), -1)[own]
                arrays |= encode(x) if encode else {}
                yield pa.RecordBatch.from_pydict({"dim": [dim]} | {name: [saved(a)] for name, a in arrays.items()})

    parts = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    schema = ", ".join(["dim long", *(f"{name} binary" for name in [*names, *more.split()])])
    return checkpointed(rows.repartition(parts).mapInArrow(pack, schema).withColumn("place", F.spark_partition_id()), "vector-blocks")


def scan(asked: DataFrame, stored: DataFrame, search: Callable[[dict], object], schema: str) -> DataFrame:
    """Let every block of ``asked`` meet every block of ``stored`` whose vectors are as long.

    ``search(queries)`` begins a search for the arrays of a query block. Its
    ``see(block)`` is called for each stored block of a run, then ``found()``
    gives the columns of ``schema``.
    """
    spark = stored.sparkSession
    last = [max(df.agg(F.max("place")).first()[0] or 0, 0) for df in (asked, stored)]
    length = max(1, min(RUN, (last[0] + 1) * (last[1] + 1) // shuffle_partitions(spark)))
    runs = last[1] // length
    queries = asked.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs)))).withColumnRenamed("place", "query_place")
    blocks = stored.withColumn("query_place", F.explode(F.sequence(F.lit(0), F.lit(last[0])))).withColumn(
        "run", (F.col("place") / length).cast("int")
    )
    met = (
        queries.withColumn("place", F.lit(-1))
        .unionByName(blocks, allowMissingColumns=True)
        .repartition(shuffle_partitions(spark), "query_place", "run")
        .sortWithinPartitions("query_place", "run", "place")
    )
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, searches = None, {}, {}

        def results() -> Iterator[pa.RecordBatch]:
            for one in searches.values():
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in one.found()], names=names)

        for batch in batches:
            for row in loaded(batch):
                if key != (row["query_place"], row["run"]):
                    yield from results()
                    key, waiting, searches = (row["query_place"], row["run"]), {}, {}
                if row["place"] < 0:
                    waiting.setdefault(row["dim"], []).append(row)
                    continue
                if row["dim"] in waiting:
                    parts = waiting.pop(row["dim"])
                    arrays = [n for n, v in parts[0].items() if isinstance(v, np.ndarray) and v.ndim and len(v) == len(parts[0]["ids"])]
                    searches[row["dim"]] = search({n: np.concatenate([p[n] for p in parts]) for n in arrays})
                if row["dim"] in searches:
                    searches[row["dim"]].see(row)
        yield from results()

    return met.mapInArrow(run, schema)


class Best:
    """The ``k`` best (score, id) of each of ``n`` queries; ties go to the smaller id."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), NONE), np.full((n, k), np.iinfo(np.int64).max)

    def least(self, i: int) -> int:
        """What a row must score at least to be among the best of query ``i``."""
        return int(self.scores[i, -1])

    def add(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(ids):
            return
        scores, ids = np.r_[self.scores[i], scores], np.r_[self.ids[i], ids]
        order = np.lexsort([ids, -scores])[: self.scores.shape[1]]
        self.scores[i], self.ids[i] = scores[order], ids[order]

    def taken(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of all places taken."""
        queries, places = np.nonzero(self.scores > NONE)
        return queries, self.ids[queries, places], self.scores[queries, places]


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best of ``found(keys, vec_id, score)`` with their rank, merged over all runs."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
