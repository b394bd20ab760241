"""Numbering rows within groups of any size, without a one-task window.

A window such as ``row_number().over(Window.partitionBy(study))`` sorts a
whole group inside one task. When one study (or one test device) holds a
large share of all rows, that task becomes the job. ``rank_within`` instead
range-partitions the rows on (group, order) so a large group is cut into
many tasks, numbers rows locally after a sort, and adds the row counts of
the earlier slices of the same group. The sliced rows are stored once: slices
computed twice could be cut at different bounds. The only per-group table is
one row per (group, slice), which is tiny.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beepframe.session import checkpointed


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition matching the given columns, nulls equal to nulls."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _shuffle_partitions(spark, default: int = 200) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", str(default))
    return int(value) if value.isdigit() else default


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group.

    Rows must be unique on ``group_cols + order_cols`` so the order is total
    and the numbering is the same on every recomputation.
    """
    spark = df.sparkSession
    n = num_partitions or _shuffle_partitions(spark)
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    pos = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    pos = checkpointed(pos, "ranked")
    slices = pos.groupBy(*group_cols, "_slice").agg(
        F.min("_mono").alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    s = slices.alias("_s")
    p = pos.alias("_p")
    on = null_safe_on(p, s, group_cols + ["_slice"])
    out = p.join(s, on, "inner").select(
        *[p[c] for c in df.columns],
        (p["_mono"] - s["_start"] + s["_before"] + 1).alias(name),
    )
    return out
