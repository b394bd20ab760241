"""Descriptive-statistics jobs over the whole answer store.

Every job reads ``answers`` and ``coding_sheet`` from a store folder and
computes all items of all studies in one Spark job; studies are just a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.operators import stats
from beepframe.sources.tables import Tables

ITEM_KEY = stats.ITEM_KEY
PERSON_KEY = stats.PERSON_KEY


def descriptives(spark: SparkSession, root: str) -> stats.Descriptives:
    """The descriptive run over a store: answers and coding sheet."""
    t = Tables(spark, root)
    return stats.Descriptives(t.answers, t.coding_sheet)


def unpivot_observations(spark: SparkSession, root: str) -> DataFrame:
    """Long rating-item answers with their numeric value (null kept)."""
    return descriptives(spark, root).obs.select("answer_id", "dataset_id", "participant", "item", "value")


def participant_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Status of every study participant for every observed rating item."""
    return descriptives(spark, root).eligibility()


def item_inclusion(spark: SparkSession, root: str) -> DataFrame:
    """Inclusion counts per rating item, only items with 3+ included."""
    return descriptives(spark, root).inclusion


def scale_range(spark: SparkSession, root: str) -> DataFrame:
    """Observed range of each kept item over included participants."""
    return descriptives(spark, root).ranges


def person_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample SD and bias-corrected skewness per included participant."""
    d = descriptives(spark, root)
    return d.included.select(*PERSON_KEY, F.col("n").cast("bigint").alias("n"), "mean", "sd", "skewness")


def floor_ceiling(spark: SparkSession, root: str) -> DataFrame:
    """Share of answers at the item-wide observed minimum and maximum."""
    return descriptives(spark, root).props


def count_modes(spark: SparkSession, root: str) -> DataFrame:
    """Number of answer-frequency peaks per included participant."""
    return descriptives(spark, root).included.select(*PERSON_KEY, "modes")


def mode_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Participants per peak-count bucket of each kept item."""
    return stats.mode_histogram(descriptives(spark, root).included)


def item_icc(spark: SparkSession, root: str) -> DataFrame:
    """One-way ICC(1) per kept item."""
    return descriptives(spark, root).icc()


def stat_summary(spark: SparkSession, root: str) -> DataFrame:
    """Median and IQR of each per-person statistic per kept item."""
    return descriptives(spark, root).summary().select(
        *ITEM_KEY, "statistic", "n_values", "median", "iqr"
    )


def density_curves(spark: SparkSession, root: str) -> DataFrame:
    """100-point kernel density curves of each per-person statistic."""
    return descriptives(spark, root).curves().select(
        *ITEM_KEY, "statistic", F.col("point").cast("int").alias("point"), "x", "y"
    )


def person_dots(spark: SparkSession, root: str) -> DataFrame:
    """Aligned per-person arrays for items with at most 150 included participants."""
    return descriptives(spark, root).dots()


def describe_items(spark: SparkSession, root: str) -> DataFrame:
    """The flat per-item report for every rating item of every study."""
    return descriptives(spark, root).report()


def item_documents(spark: SparkSession, root: str) -> DataFrame:
    """The nested per-item report with stat blocks, curves and person dots."""
    return descriptives(spark, root).documents()


def write_item_reports(documents: DataFrame, path: str) -> None:
    """One JSON Lines document set per study, with explicit nulls.

    Partitions are overwritten dynamically, so only the studies present in
    ``documents`` are replaced and every other study's files stay as they are.
    """
    (
        documents.repartition("dataset_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("dataset_id")
        .json(path)
    )


def item_index(spark: SparkSession, report_path: str) -> DataFrame:
    """(dataset_id, item) of every stored report, earlier runs included."""
    return spark.read.schema("item string, dataset_id string").json(report_path).select("dataset_id", "item").distinct()


def icc_mixed_model(spark: SparkSession, root: str) -> DataFrame:
    """ICC from a random-intercept model fitted by REML, per kept item."""
    return stats.reml_icc(descriptives(spark, root).included)


def approx_item_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every rating item in one pass.

    ``percentile_approx`` keeps a bounded quantile sketch per item and task,
    merged after the shuffle; the rank error is at most n / accuracy.
    """
    t = Tables(spark, root)
    values = stats.observations(t.answers, t.coding_sheet).filter(F.col("value").isNotNull())
    return values.groupBy(*ITEM_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(*ITEM_KEY, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def rerun_descriptives(
    answers: DataFrame,
    coding_sheet: DataFrame,
    studies: DataFrame,
    ids: DataFrame,
    report_path: str | None = None,
) -> DataFrame:
    """Item reports for the requested studies only, plus a row per unknown id.

    Answers are cut to the requested studies before anything is computed
    (on a store partitioned by study this prunes partitions), and a study's
    report never depends on other studies. With ``report_path`` the nested
    reports are written with dynamic partition overwrite, so only the
    requested studies' folders are replaced.
    """
    wanted = F.broadcast(ids.select("dataset_id").distinct())
    d = stats.Descriptives(answers.join(wanted, "dataset_id", "left_semi"), coding_sheet.join(wanted, "dataset_id", "left_semi"))
    if report_path:
        write_item_reports(d.documents(), report_path)
    known = d.report().select(
        "dataset_id", "item", F.lit(False).alias("unknown"), "n_included", "n_excluded", "icc", "scale_min", "scale_max"
    )
    unknown = ids.select("dataset_id").distinct().join(studies.select("dataset_id"), "dataset_id", "left_anti")
    missing = unknown.select(
        "dataset_id",
        F.lit(None).cast("string").alias("item"),
        F.lit(True).alias("unknown"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("n_included", "bigint"), ("n_excluded", "bigint"), ("icc", "double"), ("scale_min", "double"), ("scale_max", "double")]],
    )
    return known.unionByName(missing)


def rerun_descriptives_for_datasets(
    spark: SparkSession, root: str, extra_ids: tuple[str, ...] = ("9999",), first_n: int = 3, report_path: str | None = None
) -> DataFrame:
    """Reports of the first ``first_n`` studies (ascending id) plus the given ids, stored in ``report_path`` if given."""
    t = Tables(spark, root)
    first = t.studies.select("dataset_id").orderBy("dataset_id").limit(first_n)
    ids = first.unionByName(spark.createDataFrame([(i,) for i in extra_ids], "dataset_id string"))
    return rerun_descriptives(t.answers, t.coding_sheet, t.studies, ids, report_path)
