"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Equal sets are joined first. The
minima of hashed shingles, cut into bands, bring similar sets into common
buckets; packed low bits of the minima estimate the similarity of two members by
counting bits, and links are confirmed on the full sets.

Buckets can hold a large group of near copies, so pairs are never listed. First
each set is compared with the one it shares most buckets with among their
smallest members, which settles most buckets. In the others, only sets that are
not yet connected are compared, in blocks of bounded size, until no link is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.common import binary_column, read_table, shuffle_partitions, slices
from beepframe.llm.components import components
from beepframe.session import checkpointed

#: Two sets of similarity 0.8 share no band with probability 5e-6.
BANDS, ROWS = 40, 6
BITS = 4
#: Standard errors below the threshold from which an estimate rules a pair out.
MARGIN = 6
BLOCK = 2000

_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_PLACES = _random.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run.

    Words are separated by ASCII white space, and A to Z count as lower case.
    """
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    found = np.array([digest(w) for w in text.encode("utf-8", "replace").lower().split()], np.uint64)
    if not len(found):
        return found
    width = min(words, len(found))
    runs = sum(_mixed(found[i : len(found) - width + 1 + i] * _PLACES[i % 8] + np.uint64(i)) * _PLACES[i % 8] for i in range(width))
    return np.unique(_mixed(runs + np.uint64(width)))


def minima(shingles: np.ndarray) -> np.ndarray:
    out = np.full(len(_FACTORS), np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(shingles), 1024):
        np.minimum(out, (_FACTORS[:, None] * shingles[None, at : at + 1024]).min(1), out=out)
    return out


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = (_mixed(least).reshape(BANDS, ROWS) * _PLACES[:ROWS]).sum(1, dtype=np.uint64)
    return _mixed(keys + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def packed_bits(least: np.ndarray) -> bytes:
    """The low ``BITS`` bits of the minima, two to a byte."""
    low = (_mixed(least) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (low[::2] | low[1::2] << BITS).tobytes()


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarities of a packed signature to each row of ``many``, corrected for low bits that agree by chance."""
    differ = one ^ many
    differ |= differ >> 2
    differ |= differ >> 1
    equal = 1 - np.bitwise_count(differ & 0x11).sum(1) / (BANDS * ROWS)
    chance = 0.5**BITS
    return (equal - chance) / (1 - chance)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def links_in_block(labels: np.ndarray, probes: np.ndarray, bits: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all rows of a block which links between probes and rows connect.

    ``labels`` tells which rows are connected already. A confirmed link joins two
    labels, so few pairs are confirmed, and none that could still join two labels
    is left out.
    """
    labels, share = labels.copy(), percent / 100
    least = share - MARGIN * np.sqrt(share * (1 - share) / (BANDS * ROWS))
    for i in np.flatnonzero(probes):
        about = estimate(bits[i], bits)
        for j in sorted(np.flatnonzero((about >= least) & (labels != labels[i])), key=lambda j: -about[j]):
            if labels[i] != labels[j] and similar(sets[i], sets[j], percent):
                yield int(i), int(j)
                labels[labels == labels[j]] = labels[i]


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, size of its set, digest of the set, packed minima and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            sizes, digests, bits, keys = [], [], [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py() or "", words)
                least = minima(own) if len(own) else None
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                bits.append(packed_bits(least) if len(own) else None)
                keys.append(band_keys(least).tolist() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), binary_column(digests), binary_column(bits), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bits", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bits binary, bands array<long>"
    )


def _crowded(bands: DataFrame) -> DataFrame:
    """(band, rep, hub) for buckets of two members or more; hub is the smallest member."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = hub = None
        alone = False
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for b, rep in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if b != band:
                    band, hub, alone = b, rep, True
                elif rep != hub:
                    if alone:
                        out.append((b, hub, hub))
                        alone = False
                    out.append((b, rep, hub))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["band", "rep", "hub"])

    placed = bands.repartition(shuffle_partitions(bands.sparkSession), "band").sortWithinPartitions("band", "rep")
    return placed.mapInArrow(run, "band long, rep long, hub long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(c)] for c in ("x", "y"))
            keep = pa.array([similar(p, q, percent) for p, q in zip(x, y)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    return (
        pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(run, "a long, b long")
    )


def _rest(members: DataFrame, labels: DataFrame, bits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that ``labels`` doesn't connect yet.

    A bucket's cells pair up to ``BLOCK`` members with up to ``BLOCK`` of those
    outside its largest component, so no cell grows with the bucket.
    """
    spark = members.sparkSession
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    labelled = (
        members.select("band", "rep")
        .join(labels.join(sizes, "component").withColumnRenamed("node", "rep"), "rep", "left")
        .select("band", "rep", F.coalesce("component", "rep").alias("label"), F.coalesce("n", F.lit(1)).alias("n"))
    )
    labelled = checkpointed(labelled, "labelled-members")
    top = F.max(F.struct("n", "label"))["label"]
    open_ = labelled.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.min("label").alias("low"), F.max("label").alias("high"), top.alias("top")).where("low != high")
    outside = labelled.join(open_, "band").where("label != top").groupBy("band").agg(F.count(F.lit(1)).alias("outside"))
    open_ = checkpointed(open_.join(outside, "band").select("band", "top", F.ceil(F.col("members") / BLOCK).cast("int").alias("across"), F.ceil(F.col("outside") / BLOCK).cast("int").alias("down")), "open-buckets")

    def spot(count: str):
        return F.pmod(F.xxhash64("rep"), F.col(count)).cast("int")

    rows = labelled.join(open_, "band")
    base = rows.select("band", "rep", "label", spot("across").alias("i"), F.explode(F.sequence(F.lit(0), F.col("down") - 1)).alias("j"), F.lit(False).alias("probe"))
    probes = rows.where("label != top").select("band", "rep", "label", F.explode(F.sequence(F.lit(0), F.col("across") - 1)).alias("i"), spot("down").alias("j"), F.lit(True).alias("probe"))
    cells = base.union(probes).groupBy("band", "i", "j", "rep", "label").agg(F.max("probe").alias("probe"))
    full = (
        cells.join(bits, "rep")
        .join(sets, "rep")
        .repartition(shuffle_partitions(spark), "band", "i", "j")
        .sortWithinPartitions("band", "i", "j", "rep")
        .select("band", "i", "j", "rep", "label", "probe", "bits", "shingles")
    )

    def links(rows_: list[tuple]) -> Iterator[tuple[int, int]]:
        reps = [r[0] for r in rows_]
        bits_ = np.frombuffer(b"".join(r[3] for r in rows_), np.uint8).reshape(len(rows_), -1)
        own = [np.frombuffer(r[4], np.uint64) for r in rows_]
        for i, j in links_in_block(np.array([r[1] for r in rows_]), np.array([r[2] for r in rows_]), bits_, own, percent):
            yield reps[i], reps[j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []

        def done() -> pa.RecordBatch | None:
            found = list(links(held)) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"]) if found else None

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for band, i, j, *row in zip(*columns):
                if (band, i, j) != cell:
                    if (out := done()) is not None:
                        yield out
                    cell, held = (band, i, j), []
                held.append(tuple(row))
        if (out := done()) is not None:
            yield out

    return full.mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose shingle sets are similar.

    Two documents are linked when 100 * shared shingles >= percent * all their
    shingles. Returns per row doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, itself included) and kept (whether it is that
    document). Null and blank texts have no shingles and no links. Rows that share
    a doc_id count as one document when links are followed; rows without a doc_id
    are kept and linked with nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = checkpointed(_profiles(docs, words), "shingle-profiles")
    known = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = checkpointed(
        known.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.min_by(F.struct("bits", "bands"), "doc_id").alias("own")).select("digest", "rep", "own.*"),
        "shingle-classes",
    )
    members = checkpointed(_crowded(classes.select(F.explode("bands").alias("band"), "rep")), "bucket-members")

    wanted = members.select("rep").distinct()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1)]), 8 << 20):
                own = [shingle_set(t.as_py() or "", words).tobytes() for t in batch.column(1)[a:b]]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], binary_column(own)], names=["rep", "shingles"])

    sets = docs.join(wanted, docs["doc_id"] == wanted["rep"]).select("rep", "text").mapInArrow(hashed, "rep long, shingles binary")
    sets = checkpointed(sets.where(F.length("shingles") > 0).dropDuplicates(["rep"]), "shingle-sets")

    shared = members.where("rep != hub").groupBy("rep", "hub").agg(F.count(F.lit(1)).alias("n"))
    closest = shared.groupBy("rep").agg(F.max(F.struct("n", (-F.col("hub")).alias("low")))["low"].alias("low")).select(F.col("rep").alias("a"), (-F.col("low")).alias("b"))
    links = checkpointed(_confirmed(closest, sets, percent), "confirmed-links")
    rest = checkpointed(_rest(members, components(links), classes.select("rep", "bits"), sets, percent), "remaining-links")
    joined = components(links.union(rest))

    # equal sets, and the same id with different texts, also belong together
    found = (
        profiles.join(classes.select("digest", "rep"), "digest", "left")
        .join(joined.withColumnRenamed("node", "rep"), "rep", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id")).alias("component_id"))
    )
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents, on runs of four words."""
    return near_copies(read_table(spark, root, "documents"), words=4)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents whose group of near copies holds a smaller doc_id."""
    gone = near_copies(docs, words, percent).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
