"""Hard negatives for contrastive training, filtered by rotated one-bit codes.

A vector is turned by a few fixed random rotations, and only the signs are kept. Stored beside
them are the length of the vector along its code's direction and the length of the rest. Bit
counts then estimate any inner product, and the Cauchy-Schwarz inequality bounds what the rest
can add. Only pairs whose interval reaches the wanted scores are computed from the vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.blocks import NONE, Best, in_blocks, ranked, scan, whole_numbers
from beepframe.llm.common import read_table, worker_state
from beepframe.session import checkpointed

#: Rotations of a code, bits of a query's components, and queries whose intervals a task holds at once.
TURNS, QUERY_BITS, QUERY_SLICE = 4, 6, 32


def _rotations(dim: int) -> np.ndarray:
    """``TURNS`` rotations below each other, equal in every task."""

    def make() -> np.ndarray:
        random = np.random.default_rng(dim)
        return np.vstack([np.linalg.qr(random.standard_normal((dim, dim)))[0] for _ in range(TURNS)])

    return worker_state(f"rotations-{dim}", make)


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits (the last axis) packed into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    spare = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.pad(packed, spare).view(np.uint64)


def one_bit_codes(x: np.ndarray) -> dict:
    """The signs of the rotated vectors, the length of each code's direction, and each vector's length along it and beside it."""
    rotations = _rotations(x.shape[1])
    signs = x @ rotations.T >= 0
    direction = np.where(signs, 1.0, -1.0) @ rotations
    reach = np.maximum(np.linalg.norm(direction, axis=1), 1e-9)
    along = (x * direction).sum(1) / reach
    size = np.linalg.norm(x.astype(float), axis=1)
    return {"bits": _words(signs), "reach": reach, "along": along, "rest": np.sqrt(np.maximum(size**2 - along**2, 0)) + 1e-7 * size}


def score_intervals(queries: np.ndarray, block: dict) -> tuple[np.ndarray, np.ndarray]:
    """For each query and each vector, bounds of their inner product, from bit counts."""
    turned = queries @ _rotations(queries.shape[1]).T
    low = turned.min(1, keepdims=True)
    step = np.maximum((turned.max(1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-12)
    level = np.rint((turned - low) / step).astype(np.int64)
    planes = _words((level[:, None] >> np.arange(QUERY_BITS)[:, None] & 1).astype(bool))
    shape = len(queries), len(block["bits"])
    counts, both, ones = np.zeros(shape, np.uint32), np.empty(shape, np.uint64), np.empty(shape, np.uint8)
    for p in reversed(range(QUERY_BITS)):
        counts <<= 1
        for w, word in enumerate(np.ascontiguousarray(block["bits"].T)):
            np.bitwise_and(planes[:, p, w, None], word, out=both)
            np.bitwise_count(both, out=ones)
            counts += ones
    rounded = low + step * level
    # With signs of 1 and -1, the product is twice the sum over the set bits, less the sum over all.
    ones = np.bitwise_count(block["bits"]).sum(1)
    cosine = (2 * (low * ones + step * counts) - rounded.sum(1, keepdims=True)) / block["reach"]
    off = np.abs(turned - rounded).sum(1, keepdims=True) / block["reach"]
    size = np.linalg.norm(queries.astype(float), axis=1)[:, None]
    beside = np.sqrt(np.maximum(size**2 - np.maximum(np.abs(cosine) - off, 0) ** 2, 0))
    middle = cosine * block["along"]
    error = off * np.abs(block["along"]) + beside * block["rest"] + 1e-7 * size * (np.abs(block["along"]) + block["rest"]) + 1e-6
    return middle - error, middle + error


def _exact(queries: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floats, which multiply faster, if all their inner products are whole numbers below 2**53; else as integers."""
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(codes.astype(np.int64)).max(initial=0)) * codes.shape[1]
    kind = np.float64 if most < 1 << 53 else np.int64
    return queries.astype(kind), codes.astype(kind)


class PositiveSearch:
    """The ``k`` best rows of each query's own label."""

    def __init__(self, queries: dict, k: int):
        self.ids, self.codes, self.labels = queries["ids"], queries["codes"].astype(np.int64), queries["label"][:, 0]
        self.best = Best(len(self.ids), k)

    def see(self, block: dict) -> None:
        queries, codes = _exact(self.codes, block["codes"])
        for at in range(0, len(self.ids), QUERY_SLICE):
            lows, highs = score_intervals(self.codes[at : at + QUERY_SLICE], block)
            for i, (low, high) in enumerate(zip(lows, highs), at):
                rows = np.flatnonzero((block["label"][:, 0] == self.labels[i]) & (block["ids"] != self.ids[i]))
                k = self.best.scores.shape[1]
                sure = np.partition(low[rows], -k)[-k] if len(rows) > k else -np.inf
                rows = rows[high[rows] >= max(sure, self.best.least(i))]
                self.best.add(i, (codes[rows] @ queries[i]).astype(np.int64), block["ids"][rows])

    def found(self) -> tuple:
        queries, ids, scores = self.best.taken()
        return self.ids[queries], ids, scores


class NegativeSearch:
    """The ``k`` best rows of other labels in the wanted range below each positive's score."""

    def __init__(self, queries: dict, k: int, least: int, most: int):
        self.ids, self.codes, self.labels = queries["ids"], queries["codes"].astype(np.int64), queries["label"][:, 0]
        positive = queries["positive_scores"]
        self.low = -(-positive // 100 * least + -positive % 100 * least // 100)
        self.high = positive // 100 * most + positive % 100 * most // 100
        self.best = Best(positive.size, k)

    def see(self, block: dict) -> None:
        queries, codes = _exact(self.codes, block["codes"])
        wide = self.low.shape[1]
        for at in range(0, len(self.ids), QUERY_SLICE):
            lows, highs = score_intervals(self.codes[at : at + QUERY_SLICE], block)
            for i, (low, high) in enumerate(zip(lows, highs), at):
                wanted = [(j, max(int(self.low[i, j]), self.best.least(i * wide + j)), int(self.high[i, j])) for j in range(wide)]
                wanted = [w for w in wanted if w[1] <= w[2]]
                if not wanted:
                    continue
                reach = (high >= min(w[1] for w in wanted)) & (low <= max(w[2] for w in wanted))
                rows = np.flatnonzero(reach & (block["label"][:, 0] != self.labels[i]))
                scores = (codes[rows] @ queries[i]).astype(np.int64)
                for j, floor, ceiling in wanted:
                    own = (scores >= floor) & (scores <= ceiling)
                    self.best.add(i * wide + j, scores[own], block["ids"][rows[own]])

    def found(self) -> tuple:
        places, ids, scores = self.best.taken()
        queries, positive = np.divmod(places, self.low.shape[1])
        return self.ids[queries], (positive + 1).astype(np.int32), ids, scores


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, rows of other labels that score nearly as high.

    Both tables hold (vec_id, embedding, label); a score is the inner product with
    the anchor, each component x counting as floor(``scale`` * x). The positives
    are an anchor's ``positives`` best other rows of its label. The negatives are
    the ``negatives`` best rows of other labels with a score from ``least`` to
    ``most`` percent of the positive's. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; ties go to the smaller vec_id.
    An anchor without positives, or a positive without such negatives, gives no
    row. Rows without id or label, and null, empty, infinite or undefined vectors,
    take no part; vectors of different lengths never meet. An anchor id that
    occurs twice is used once, with its smaller label and vector; other rows that
    occur twice count twice. Other columns are ignored.
    """

    def ready(df: DataFrame) -> DataFrame:
        return whole_numbers(df.where("label is not null").withColumn("label", F.col("label").cast("long")), scale, "label")

    stored = in_blocks(ready(vectors), one_bit_codes, "bits reach along rest")
    once = ready(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "codes")).alias("row")).select("vec_id", "row.codes", "row.label")
    asked = checkpointed(once, "anchors")
    found = scan(in_blocks(asked), stored, lambda block: PositiveSearch(block, positives), "anchor_id long, vec_id long, score long")
    positive = checkpointed(ranked(found, ["anchor_id"], positives), "positives")

    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    padded = F.concat("scores", F.array_repeat(F.lit(NONE), F.lit(positives) - F.size("scores")))
    known = positive.groupBy(F.col("anchor_id").alias("vec_id")).agg(scores.alias("scores")).select("vec_id", padded.alias("positive_scores"))
    found = scan(
        in_blocks(asked.join(known, "vec_id")),
        stored,
        lambda block: NegativeSearch(block, negatives, least, most),
        "anchor_id long, positive int, vec_id long, score long",
    )
    own = positive.select("anchor_id", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        ranked(found, ["anchor_id", "positive"], negatives)
        .join(own, ["anchor_id", "positive"])
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )


def mined_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every embedding whose vec_id is divisible by 50; labels of ids divisible by 7 count as the next one."""
    vectors = read_table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", label)
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 50 == 0))
