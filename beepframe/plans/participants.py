"""Jobs on participant attributes, enrolments and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.functions.columns import norm
from beepframe.operators import answers as A
from beepframe.operators import participants as P
from beepframe.sources.tables import Tables


def build_static_table(spark: SparkSession, root: str) -> DataFrame:
    """The static table: distinct cleaned attribute versions per participant."""
    return P.static_table(Tables(spark, root).participant_attributes)


def write_static_table(static: DataFrame, panel_path: str) -> None:
    """Write the static table next to the panel, partitioned by study."""
    static.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset_id").parquet(
        panel_path.rstrip("/") + "_static"
    )


def detect_static_columns(spark: SparkSession, root: str) -> DataFrame:
    """Attributes that never change within any participant of a study."""
    return P.detect_static_columns(Tables(spark, root).participant_attributes)


def attach_static_to_panel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with their participants' static attributes."""
    t = Tables(spark, root)
    sess = A.sessions(t.answers).drop("n_rows")
    return P.attach_static(sess, P.static_table(t.participant_attributes))


def merge_participant_sources(spark: SparkSession, root: str) -> DataFrame:
    """Session counts, enrolments and attributes by chained outer joins."""
    t = Tables(spark, root)
    a = (
        t.answers.select("dataset_id", norm("participant").alias("participant"), "session")
        .groupBy("dataset_id", "participant")
        .agg(F.count_distinct("session").alias("n_sessions"))
    )
    b = t.enrolments.select("dataset_id", norm("participant").alias("participant"), "enrolled_at", "cohort")
    c = t.participant_attributes.select(
        "dataset_id", norm("participant").alias("participant"), "wave", "age", "gender", "trait"
    ).distinct()
    return P.merge_sources([a, b, c]).select(
        "dataset_id", "participant", "n_sessions", "enrolled_at", "cohort", "wave", "age", "gender", "trait"
    )


def attach_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Pair each study's stored trait values with its participants by position.

    Values are taken in recording order (recorded_at, then wave, raw id and
    value, missing ones last) and participants in order of first appearance
    (earliest prompt, then id); the i-th value goes to the i-th participant.
    """
    t = Tables(spark, root)
    values = t.participant_attributes.select(
        "dataset_id", "recorded_at", "wave", F.col("participant").alias("source_id"), "trait"
    )
    ids = (
        t.answers.select("dataset_id", norm("participant").alias("participant"), "sent_at")
        .groupBy("dataset_id", "participant")
        .agg(F.min("sent_at").alias("first_seen"))
    )
    value_order = [F.col(c).asc_nulls_last() for c in ("recorded_at", "wave", "source_id", "trait")]
    out = P.attach_by_position(values, value_order, ids, ["first_seen", "participant"], ["dataset_id"])
    return out.select("dataset_id", F.col("position").cast("bigint"), "participant", "trait")
