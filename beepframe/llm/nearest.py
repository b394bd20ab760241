"""Nearest neighbours by inner product, with a block matrix join.

Vectors are packed into blocks. Each pair of a query block and a candidate
block is one task's tile: products of 8-bit codes give every inner product up
to a known error, pairs that can't be among a query's best are dropped by that
bound, and the others are computed again in double precision. Heaps merge the
tiles' best. Because the bound holds for every pair, nothing is missed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beepframe.llm.common import read_table, shuffle_partitions
from beepframe.session import checkpointed

#: Candidate blocks travel once to each query block, so query blocks are large; products take a slice of one at a time.
QUERY_ROWS, QUERY_SLICE, CANDIDATE_ROWS = 16_384, 1024, 4096


def _usable(vector: Column) -> Column:
    """Vectors with finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _blocks(vectors: DataFrame, rows: int, copies: int) -> DataFrame:
    """Pack (vec_id, embedding) into rows of up to ``rows`` vectors of one length.

    Of equal vectors in a block only the ``copies`` with the smallest ids can be
    among a query's best, so the others are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(dim: int, parts: list) -> pa.RecordBatch:
            ids, x = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            order = np.lexsort([ids])
            _, same = np.unique(x[order], axis=0, return_inverse=True)
            same = same.ravel()
            by = np.argsort(same, kind="stable")
            starts = np.r_[0, np.flatnonzero(np.diff(same[by])) + 1]
            place = np.arange(len(by)) - np.repeat(starts, np.diff(np.r_[starts, len(by)]))
            kept = np.sort(order[by[place < copies]])
            return pa.RecordBatch.from_pydict({"dim": [dim], "ids": [ids[kept].tobytes()], "vectors": [x[kept].tobytes()]})

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            for dim in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == dim)
                x = flat[(ends[own] - dim)[:, None] + np.arange(dim)]
                for at in range(0, len(own), rows):
                    part = (ids[own[at : at + rows]], x[at : at + rows])
                    if sum(len(p[0]) for p in held.get(dim, [])) + len(part[0]) > rows:
                        yield block(dim, held.pop(dim))
                    held.setdefault(dim, []).append(part)
        for dim, parts in held.items():
            yield block(dim, parts)

    return vectors.mapInArrow(pack, "dim long, ids binary, vectors binary")


def _matrix(vectors: pa.Buffer, rows: int, dim: int) -> np.ndarray:
    """A block's vectors in double precision; they are stored in the precision of the table."""
    return np.frombuffer(vectors, f"<f{len(vectors) // (rows * dim)}").reshape(rows, dim).astype(np.float64)


def _codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes (as floats, whose products are exact), their steps, and the lengths of the rounding errors."""
    step = np.abs(x).max(1) / 127
    codes = np.rint(x / step[:, None])
    return codes.astype(np.float32), step, np.linalg.norm(x - codes * step[:, None], axis=1)


def tile_best(query_ids, queries, ids, candidates, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its best up to ``k`` candidates of one tile: (query id, ids, scores)."""
    qc, qs, qe = _codes(queries)
    cc, cs, ce = _codes(candidates)
    about = (qc @ cc.T) * (qs[:, None] * cs)
    # |x.y - x'.y'| <= |x - x'||y| + |x'||y - y'|, and a little for rounding here
    size, coded = np.linalg.norm(candidates, axis=1), np.linalg.norm(qc * qs[:, None], axis=1)
    error = (qe[:, None] * size + coded[:, None] * ce) * (1 + 1e-6) + 1e-6 * coded[:, None] * size
    about[query_ids[:, None] == ids] = -np.inf
    low = about - error
    least = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
    for i, row in enumerate((about + error >= least[:, None]) & (about > -np.inf)):
        alive = np.flatnonzero(row)
        scores = (candidates[alive] * queries[i]).sum(1)
        best = np.lexsort([ids[alive], -scores])[:k]
        yield int(query_ids[i]), ids[alive[best]], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both hold (vec_id, embedding). Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id. A query is never its own neighbour.
    Vectors of another length, null or zero vectors, those with null, infinite
    or undefined components and rows without an id take no part. A query id that
    occurs twice is asked once, with the smaller of its vectors; a candidate row
    that occurs twice is ranked twice. Other columns are ignored.
    """
    spark = vectors.sparkSession

    def ready(df: DataFrame) -> DataFrame:
        single = df.schema["embedding"].dataType == T.ArrayType(T.FloatType())
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if single else "array<double>")).where(
            F.col("vec_id").isNotNull() & _usable(F.col("embedding"))
        )

    candidates = checkpointed(_blocks(ready(vectors), CANDIDATE_ROWS, k + 1), "candidate-blocks").withColumn(
        "block", F.monotonically_increasing_id()
    )
    once = ready(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = checkpointed(_blocks(once, QUERY_ROWS, 1 << 30), "query-blocks")
    places = candidates.groupBy("dim").agg(F.collect_list("block").alias("blocks"))
    tiles = (
        asked.join(F.broadcast(places), "dim")
        .select(F.explode("blocks").alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "dim")
        .join(candidates.drop("dim"), "block")
        .repartition(shuffle_partitions(spark))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dim = batch.column("dim")[i].as_py()
                query_ids, ids = (np.frombuffer(batch.column(c)[i].as_buffer(), np.int64) for c in ("query_ids", "ids"))
                queries = _matrix(batch.column("queries")[i].as_buffer(), len(query_ids), dim)
                vectors = _matrix(batch.column("vectors")[i].as_buffer(), len(ids), dim)
                best = []
                for at in range(0, len(queries), QUERY_SLICE):
                    best += tile_best(query_ids[at : at + QUERY_SLICE], queries[at : at + QUERY_SLICE], ids, vectors, k)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([b[0] for b in best], [len(b[1]) for b in best]).astype(np.int64)),
                        pa.array(np.concatenate([b[1] for b in best])),
                        pa.array(np.concatenate([b[2] for b in best])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list] = {}
        for batch in batches:
            for query, vec, value in zip(*(c.to_pylist() for c in batch.columns)):
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (value, -vec))
        rows = [(q, n, -vec, value) for q, heap in heaps.items() for n, (value, vec) in enumerate(sorted(heap, reverse=True), 1)]
        if rows:
            q, n, vec, value = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(q, pa.int64()), pa.array(n, pa.int32()), pa.array(vec, pa.int64()), pa.array(value, pa.float64())],
                names=["query_id", "rank", "vec_id", "score"],
            )

    found = tiles.mapInArrow(score, "query_id long, vec_id long, score double")
    return found.repartition(shuffle_partitions(spark), "query_id").mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings for every row whose vec_id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
