"""Approximate counts for quick looks at very large stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.functions.columns import norm
from beepframe.plans.descriptives import approx_item_quantiles
from beepframe.sources.tables import Tables

__all__ = ["approx_distinct_participants", "approx_item_quantiles"]


def approx_distinct_participants(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct participants and sessions per study.

    Each task keeps a fixed-size sketch per study, so a study with a huge
    share of rows costs no more memory than a small one.
    """
    a = Tables(spark, root).answers
    return a.groupBy("dataset_id").agg(
        F.greatest(F.lit(1), F.approx_count_distinct(norm("participant"), rsd)).cast("bigint").alias("participants_est"),
        F.greatest(F.lit(1), F.approx_count_distinct("session", rsd)).cast("bigint").alias("sessions_est"),
    )
