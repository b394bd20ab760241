"""Clusters of integer vectors around centroids, with Ptolemaic pivots.

The centroids after the first round become fixed pivots, and every vector's distances to them
are stored. For pivots p and s, Ptolemy's inequality says that a vector x and a centroid c are at
least |d(x,p) d(c,s) - d(x,s) d(c,p)| / d(p,s) apart. A centroid whose bound is above the distance
of a nearer one is left out; the others are compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.blocks import in_blocks, loaded, saved, whole_numbers
from beepframe.llm.common import read_table
from beepframe.session import checkpointed

#: Pivots that each pivot is paired with, and what rounding may add to a bound, as a share of it.
PARTNERS, ROUNDING = 4, 1e-12


def squared_distances(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((x - centre) ** 2).sum(1)


def lower_bounds(to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers that the squared distances of vectors (rows) to centroids (columns) don't fall below."""
    k = len(pivots)
    between = np.sqrt([squared_distances(pivots, p) for p in pivots])
    moved = np.sqrt([squared_distances(pivots, c) for c in centroids])
    bounds = np.zeros((len(to_pivots), k))
    for p in range(k):
        for s in {(p + n) % k for n in range(1, PARTNERS + 1)} - {p}:
            if between[p, s]:
                one, other = to_pivots[:, p] * moved[p, s], to_pivots[:, s] * moved[p, p]
                apart = (np.abs(one - other) - ROUNDING * (one + other)) / between[p, s]
                bounds[:, p] = np.maximum(bounds[:, p], apart)
    return bounds**2 * (1 - ROUNDING)


def assign(x: np.ndarray, centroids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid and squared distance, ties to the smaller number; and how many distances that took."""
    number = bounds.argmin(1)
    distance = ((x - centroids[number]) ** 2).sum(1)
    compared = len(x)
    for j, centre in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, j] <= distance) & (number != j))
        new = squared_distances(x[rows], centre)
        better = (new < distance[rows]) | ((new == distance[rows]) & (j < number[rows]))
        number[rows[better]], distance[rows[better]] = j, new[better]
        compared += len(rows)
    return number, distance, compared


def _bounds(block: dict, pivots: np.ndarray | None, centroids: np.ndarray) -> np.ndarray:
    if pivots is None:
        return np.zeros((len(block["ids"]), len(centroids)))
    return lower_bounds(block["to_pivots"], pivots, centroids)


def _moved(blocks: DataFrame, centroids: np.ndarray, pivots: np.ndarray | None) -> np.ndarray:
    """The exact floor of each cluster's mean; an empty cluster keeps its centroid."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in loaded(batch):
                x = block["codes"].astype(np.int64)
                number, _, _ = assign(x, centroids, _bounds(block, pivots, centroids))
                for j in np.unique(number).tolist():
                    own, at = x[number == j], np.arange(x.shape[1], dtype=np.int32)
                    columns = {"cluster": np.full_like(at, j), "at": at, "total": own.sum(0), "n": np.full(len(at), len(own))}
                    yield pa.RecordBatch.from_pydict(columns)

    parts = blocks.mapInArrow(sums, "cluster int, at int, total long, n long")
    new = centroids.copy()
    for row in parts.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        new[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    return new


def _with_pivots(blocks: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in loaded(batch):
                x = block["codes"].astype(np.int64)
                near = np.sqrt(np.column_stack([squared_distances(x, p) for p in pivots]))
                yield pa.RecordBatch.from_pydict({"ids": [saved(block["ids"])], "codes": [saved(block["codes"])], "to_pivots": [saved(near)]})

    return checkpointed(blocks.mapInArrow(measure, "ids binary, codes binary, to_pivots binary"), "pivot-distances")


def clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, length: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign each (vec_id, embedding) of ``length`` components to one of ``k`` centroids.

    Each component x counts as floor(``scale`` * x). The first centroids are the
    ``k`` vectors with the smallest SHA-256 of "``seed``:vec_id". Each round moves
    the centroids to the floor of their vectors' mean; afterwards all vectors are
    assigned once more. Returns vec_id, cluster, distance (squared), the sums of
    the distances over the cluster (cluster_inertia) and over all (inertia), and
    the hash of the cluster's centroid. Ties go to the smaller cluster.

    Rows without an id, vectors of another length and those with null, infinite
    or undefined components are left out. A row that occurs twice counts twice.
    With fewer than ``k`` vectors, each starts a cluster. Other columns are ignored.
    ``k`` centroids and their mutual distances are held by every task.
    """
    ready = whole_numbers(vectors.where(F.size("embedding") == length), scale)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = ready.select(name.alias("name"), "codes").orderBy("name", "codes").limit(k).collect()
    centroids = np.array([row["codes"] for row in first], np.int64).reshape(len(first), length)
    blocks, pivots = in_blocks(ready), None
    for n in range(rounds):
        if n == 1:
            pivots, blocks = centroids, _with_pivots(blocks, centroids)
        centroids = _moved(blocks, centroids, pivots)

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in loaded(batch):
                number, distance, _ = assign(block["codes"].astype(np.int64), centroids, _bounds(block, pivots, centroids))
                yield pa.RecordBatch.from_pydict({"vec_id": block["ids"], "cluster": number.astype(np.int32), "distance": distance})

    found = checkpointed(blocks.mapInArrow(last, "vec_id long, cluster int, distance long"), "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [
        (j, sums[j], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[j].tolist())).encode()).hexdigest()) for j in sorted(sums)
    ]
    per_cluster = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(per_cluster, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters, after three rounds."""
    return clusters(read_table(spark, root, "embeddings"))
