"""Exact quantiles within groups of any size, without sorting the rows.

Histograms narrow down where the wanted values lie: each round counts a group's values in
equal bins and goes on only with the bin that holds a wanted rank. Once a bin holds few
values, these are ordered and the value is read off. Counts are aggregated before they are
shuffled, so a group that holds most of the rows is no more work for one task than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beepframe.session import checkpointed

#: Bins of a histogram, and the most values that are ordered in one task.
BINS, FEW = 1024, 10_000


def _holding(sums: DataFrame, group: list[str], order: str) -> DataFrame:
    """Rows whose count ``n`` reaches a wanted rank, with only those ranks; ``below`` moves up to the row."""
    upto = F.sum("n").over(Window.partitionBy(*group, "below").orderBy(order)) + F.col("below")
    placed = sums.withColumn("_upto", upto).withColumn("ranks", F.expr("filter(ranks, r -> r > _upto - n and r <= _upto)"))
    return placed.where(F.size("ranks") > 0).withColumn("below", F.col("_upto") - F.col("n")).drop("_upto")


def exact_quantiles(rows: DataFrame, group: list[str], value: str, counts: DataFrame, shares: list[float]) -> DataFrame:
    """Type-7 quantiles of a finite ``value`` in each group: (group, quantiles), in the order of ``shares``.

    ``counts`` holds each group's number of values ``n_values`` and its smallest
    and largest, ``min_v`` and ``max_v``. The quantile p of sorted v1..vn is at
    position 1 + (n - 1)p, between two values by linear interpolation.
    """
    position = [1 + (F.col("n_values") - 1) * F.lit(p) for p in shares]
    ranks = F.array_distinct(F.array(*[f(p).cast("long") for p in position for f in (F.floor, F.ceil)]))
    v = F.col(value)
    places = counts.select(*group, ranks.alias("ranks"), F.lit(0).cast("long").alias("below"), F.col("min_v").alias("low"), F.col("max_v").alias("high"), F.col("n_values").alias("n"))
    wide = (F.col("n") > FEW) & (F.col("low") < F.col("high"))
    while not places.where(wide).isEmpty():
        # Halves keep the width of the widest range finite.
        share = (v / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        inside = rows.join(places.where(wide).drop("n"), group).where((v >= F.col("low")) & (v <= F.col("high")))
        bins = inside.groupBy(*group, "ranks", "below", F.least(F.floor(share * BINS), F.lit(BINS - 1)).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(v).alias("low"), F.max(v).alias("high")
        )
        places = checkpointed(_holding(bins, group, "bin").select(*places.columns).unionByName(places.where(~wide)), "quantile-places")
    inside = rows.join(places.drop("n"), group).where((v >= F.col("low")) & (v <= F.col("high")))
    values = inside.groupBy(*group, "ranks", "below", v.alias("_v")).agg(F.count(F.lit(1)).alias("n"))
    found = _holding(values, group, "_v").select(*group, F.explode("ranks").alias("_rank"), "_v")
    by_rank = found.groupBy(*group).agg(F.map_from_entries(F.collect_set(F.struct("_rank", "_v"))).alias("_at"))

    def quantile(p: Column) -> Column:
        low, high = (F.try_element_at("_at", f(p).cast("long")) for f in (F.floor, F.ceil))
        return low + (p - F.floor(p)) * (high - low)

    return by_rank.join(counts.select(*group, "n_values"), group).select(*group, F.array(*[quantile(p) for p in position]).alias("quantiles"))
