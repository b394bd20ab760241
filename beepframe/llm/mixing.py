"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed hash. A source's budget, beyond whole repeats of
all its documents, is met by taking the documents whose hash lies below a
threshold. Thresholds come from histograms of words by source and hash bucket:
the bucket where the budget runs out is refined by the next bits of the hash,
and only its documents are counted again. Nothing is sorted, and a larger
budget always takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.common import read_table
from beepframe.session import checkpointed

WORDS = r"[^\x20\x09-\x0D]+"
#: Bits of the hash that each histogram reads, and how many histograms there are.
STEP, LEVELS = 12, 4
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3


def share_targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Split the summed sizes by weight; no target exceeds ``most`` times its size.

    What a capped source can't take is shared again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        share = {i: left * weights[i] / total for i in open_}
        full = {i for i in open_ if share[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else share[i]
            left -= targets[i]
        open_ -= full or set(open_)
    return targets


def _bucket(level: int) -> Column:
    """The hash bits that the histograms up to ``level`` have read."""
    return F.shiftright("_hash", STEP * (LEVELS - level))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How many words of each of ``docs(doc_id, text, source)`` the mix takes.

    Sources in code-point order, null last, weigh ``weights`` in turn. Returns
    doc_id, size (words), source_size, target (of the source) and taken, which
    counts repeats. A null or blank text has size 0 and is taken 0 times. The
    document on the threshold is taken in part, so that each source meets its
    target to the word; rows that share a doc_id share its hash and, on the
    threshold, the rest of the budget. The number of sources must fit the
    driver: the mix has one weight for each. Other columns are ignored.
    """
    spark = docs.sparkSession
    sized = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))), 64 - STEP * LEVELS).alias("_hash"),
    )
    sized = checkpointed(sized, "sizes")
    sources = [(r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()]
    sources.sort(key=lambda s: (s[0] is None, (s[0] or "").encode("utf-32-be")))
    targets = share_targets([n for _, n in sources], [weights[i % len(weights)] for i in range(len(sources))])
    # per source: whole repeats, then the words still to take below the threshold
    plan = []
    for (source, size), target in zip(sources, targets):
        repeats = int(target // size) if size else 0
        plan.append([source, size, target, repeats, round(target) - repeats * size, 0, 0])
    layout = "source string, source_size long, target double, _repeats long, _rest long, _edge long, _edge_size long"

    def joined(rows: DataFrame) -> DataFrame:
        # one row per source, already held by the driver
        limits = F.broadcast(spark.createDataFrame([tuple(p) for p in plan], layout).withColumnRenamed("source", "_source"))
        return rows.join(limits, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    for level in range(1, LEVELS + 1):
        inside = joined(sized).where((F.col("_rest") > 0) & (_bucket(level - 1) == F.col("_edge")))
        counted = inside.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("n")).where("n > 0").collect()
        by_source: dict = {}
        for r in counted:
            by_source.setdefault(r["source"], []).append((r["bucket"], r["n"]))
        for p in plan:
            for bucket, n in sorted(by_source.get(p[0], [])):
                if n >= p[4]:
                    p[5:] = [bucket, n]
                    break
                p[4] -= n
    below, edge = F.col("_hash") < F.col("_edge"), F.col("_hash") == F.col("_edge")
    extra = F.when(F.col("_rest") <= 0, 0).when(below, F.col("size")).when(edge, F.floor(F.col("size") * F.col("_rest") / F.col("_edge_size"))).otherwise(0)
    return joined(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("_repeats") * F.col("size") + extra).cast("long").alias("taken")
    )


def mixed_sizes(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents takes of each, with sources weighing 5, 2, 1 in turn."""
    return mix(read_table(spark, root, "documents").select("doc_id", "text", "source"))


def repeat_mixed(docs: DataFrame) -> DataFrame:
    """The rows of the mix: each document as often as the mix takes it, in whole copies.

    The document on a source's threshold is rounded to the nearest whole copy.
    Documents without words carry nothing to weigh and stay once. Rows that
    share a doc_id are repeated equally often.
    """
    taken = mix(docs).select(
        F.col("doc_id").alias("_id"),
        F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies"),
    ).dropDuplicates(["_id"])
    whole = docs.select(F.col("doc_id").alias("_key"), F.struct("*").alias("_doc"))
    return (
        whole.join(taken, F.col("_key").eqNullSafe(F.col("_id")))
        .select("_doc", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
        .select("_doc.*")
    )
