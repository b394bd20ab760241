"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its prefixes. Two
subtractions give the hash of any span, so span equality costs the same at any
length, and a binary search over it finds how far two texts agree. The
fingerprint holds the hash of the whole text, those of some of its prefixes and a
sketch of the hashes of all its short spans; two fingerprints tell how alike
their texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.common import read_table, shuffle_partitions, worker_state

#: A Mersenne prime: products of two residues fit 64 bits.
PRIME = (1 << 31) - 1
BASES = (1_000_003, 77_224_367)
#: Code points per hashed span, and cells of the sketch.
SPAN, CELLS = 16, 64
#: Prefix lengths whose hashes a fingerprint holds, each up to a sixth above the one before.
MARKS = np.unique((7 / 6) ** np.arange(0, 160)).astype(np.int64)
MARKS = np.unique(MARKS[MARKS < 1 << 31])
EMPTY = np.uint32(0xFFFFFFFF)


class Powers:
    """Powers of a base modulo ``PRIME``, and of its inverse, as far as the longest text so far."""

    def __init__(self, base: int) -> None:
        self.steps = (base, pow(base, -1, PRIME))
        self.up, self.down = (np.ones(1, np.uint64) for _ in range(2))

    def reach(self, n: int) -> None:
        while len(self.up) <= n:
            for name, step in zip(("up", "down"), self.steps):
                known = getattr(self, name)
                setattr(self, name, np.concatenate([known, known * np.uint64(pow(step, len(known), PRIME)) % PRIME]))


class PrefixHashes:
    """The prefix arrays of one text, one for each base."""

    def __init__(self, points: np.ndarray, powers: list[Powers]) -> None:
        self.n, self.powers, self.prefixes = len(points), powers, []
        for p in powers:
            p.reach(self.n)
            terms = (points.astype(np.uint64) + np.uint64(1)) * p.up[: self.n] % PRIME
            self.prefixes.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % PRIME]))

    def span(self, start, stop, which: int = 0):
        """Hashes of the spans [start, stop), which may be arrays."""
        h = self.prefixes[which]
        return (h[stop] + np.uint64(PRIME) - h[start]) % PRIME * self.powers[which].down[start] % PRIME

    def whole(self) -> tuple[int, ...]:
        return tuple(int(h[-1]) for h in self.prefixes)


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many code points of ``a`` from ``i`` and ``b`` from ``j`` agree, by binary search."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        if all(a.span(i, i + middle, k) == b.span(j, j + middle, k) for k in range(len(a.prefixes))):
            low = middle
        else:
            high = middle - 1
    return low


def sketch(hashes: PrefixHashes) -> np.ndarray:
    """The smallest mixed span hash of each cell; a cell without spans is ``EMPTY``.

    A text shorter than a span is one span.
    """
    out = np.full(CELLS, EMPTY, np.uint32)
    if not hashes.n:
        return out
    width = min(SPAN, hashes.n)
    h = hashes.prefixes[0]
    spans = (h[width:] + np.uint64(PRIME) - h[:-width]) % PRIME * hashes.powers[0].down[: hashes.n - width + 1] % PRIME
    mixed = (spans * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(26)  # 38 well-mixed bits
    cell, value = (mixed & np.uint64(CELLS - 1)).astype(np.int64), (mixed >> np.uint64(6)).astype(np.uint32)
    np.minimum.at(out, cell, value)
    return out


class Print(NamedTuple):
    """A fingerprint: length, hashes of the whole text, hashes of its prefixes at ``MARKS``, and the sketch."""

    n: int
    whole: tuple[int, ...]
    marks: np.ndarray
    cells: np.ndarray

    def __str__(self) -> str:
        head = "%08x%08x%08x%02x" % (self.n, *self.whole, len(self.marks))
        return head + self.marks.astype(">u4").tobytes().hex() + self.cells.astype(">u4").tobytes().hex()


def fingerprint(hashes: PrefixHashes) -> Print:
    places = MARKS[: np.searchsorted(MARKS, hashes.n, "right")]
    return Print(hashes.n, hashes.whole(), hashes.prefixes[0][places].astype(np.uint32), sketch(hashes))


def likeness(a: Print, b: Print) -> float:
    """How much two texts agree, from 0 to 1, judged by their fingerprints alone.

    The larger of two shares: of the short spans that both have, and of the
    longer text up to the last mark before which the texts are equal. Equal
    texts, two empty ones too, give 1.
    """
    if a[:2] == b[:2]:
        return 1.0
    used = (a.cells != EMPTY) | (b.cells != EMPTY)
    spans = ((a.cells == b.cells) & used).sum() / max(1, used.sum())
    low, high = 0, min(len(a.marks), len(b.marks))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a.marks[middle - 1] == b.marks[middle - 1] else (low, middle - 1)
    start = MARKS[low - 1] / max(a.n, b.n) if low else 0.0
    return float(max(spans, start))


def _powers() -> list[Powers]:
    return worker_state("powers", lambda: [Powers(b) for b in BASES])


def hashes_of(text: str) -> PrefixHashes:
    return PrefixHashes(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), _powers())


def beside_next(docs: DataFrame, spread: int = 4) -> DataFrame:
    """Place ``docs`` so that each row is followed by the next one in descending ``_order``.

    Rows get ``_slice``, a run of orders. A slice's smallest row is followed by
    the largest row of the slice below, which visits it as a ``_guest``; the
    smallest row of all is followed by the largest.
    """
    spark = docs.sparkSession
    n = shuffle_partitions(spark) * spread
    cuts = sorted(set(docs.approxQuantile("_order", [i / n for i in range(1, n)], 0.1 / n)))
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_order", outputCol="_slice").transform(docs)
    tops = sorted(placed.groupBy("_slice").agg(F.max("_order").alias("top")).collect())
    if not tops:
        return placed.withColumn("_guest", F.lit(False))
    visits = [(r["top"], tops[(i + 1) % len(tops)]["_slice"]) for i, r in enumerate(tops)]
    hosts = F.broadcast(spark.createDataFrame(visits, "_order long, _host double"))  # one row per slice
    stops = F.array(
        F.struct(F.col("_slice").alias("at"), F.lit(False).alias("guest")),
        F.struct(F.col("_host").alias("at"), F.lit(True).alias("guest")),
    )
    return (
        placed.join(hosts, "_order", "left")
        .withColumn("_stop", F.explode(F.filter(stops, lambda x: x["at"].isNotNull())))
        .select(*docs.columns, F.col("_stop.at").alias("_slice"), F.col("_stop.guest").alias("_guest"))
        .repartitionByRange(shuffle_partitions(spark), "_slice")
        .sortWithinPartitions("_slice", "_guest", F.desc("_order"), F.desc("text"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each of ``docs(doc_id, text)`` and an edited copy of it.

    The edit replaces the last third of the code points by the first as many of
    the next document in descending doc_id (after the last: the first). Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (likeness to the edited text and to the next document) and
    shared_start, how many leading code points the edit leaves as they were. A null text is
    empty; a null doc_id sorts below all others; rows that share a doc_id follow
    one another by descending text. Other columns are ignored.
    """
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "shared_start"]
        before = None
        for batch in batches:
            rows = []
            for doc_id, text, at, guest in zip(*(batch.column(i) for i in range(4))):
                if before is None and guest.as_py():
                    continue  # a second guest: the first was the largest
                text = text.as_py()
                hashes = hashes_of(text)
                own_print = fingerprint(hashes)
                if before is not None:
                    last_id, last_text, last, last_print = before
                    cut = last.n // 3
                    edited = last_text[: last.n - cut] + text[:cut]
                    new = hashes_of(edited)
                    new_print = fingerprint(new)
                    rows.append(
                        (
                            last_id,
                            last.n,
                            hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                            str(last_print),
                            str(new_print),
                            likeness(last_print, new_print),
                            likeness(last_print, own_print),
                            common_extension(last, 0, new, 0),
                        )
                    )
                before = None if guest.as_py() else (doc_id.as_py(), text, hashes, own_print)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*rows))], names=names)

    ordered = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62))).alias("_order"),
    )
    return (
        beside_next(ordered)
        .select("doc_id", "text", "_slice", "_guest")
        .mapInArrow(
            run,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
            " near_edited double, near_next double, shared_start long",
        )
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document, compared with its edited copy and its neighbour."""
    return compare_with_edits(read_table(spark, root, "documents"))
