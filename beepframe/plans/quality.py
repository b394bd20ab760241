"""Data-quality jobs: each reads the store and returns its findings as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.functions.columns import is_blank, norm
from beepframe.operators import answers as A
from beepframe.operators import quality as Q
from beepframe.operators import stats
from beepframe.operators import timeline as TL
from beepframe.operators.participants import static_table
from beepframe.plans.participants import write_static_table
from beepframe.plans.sessions import harmonised_panel
from beepframe.session import checkpointed, work_dir
from beepframe.sources.tables import Tables
from beepframe.sources.versions import StudyTable


def find_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Items whose answers hold missing-value codes typed as text."""
    return Q.find_sentinels(Q.item_values(Tables(spark, root).answers))


def find_empty_items(spark: SparkSession, root: str) -> DataFrame:
    """Items with no real answer in a study."""
    return Q.find_empty_items(Q.item_values(Tables(spark, root).answers))


def check_participant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Observed against declared participant counts."""
    t = Tables(spark, root)
    return Q.check_participant_counts(t.answers, t.studies)


def check_item_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Unannotated items and annotations without data."""
    t = Tables(spark, root)
    return Q.check_item_coverage(Q.item_values(t.answers), t.coding_sheet)


def check_scales(spark: SparkSession, root: str) -> DataFrame:
    """Observed values of rating items against declared category counts."""
    t = Tables(spark, root)
    return Q.check_scales(Q.item_values(t.answers), t.coding_sheet)


def check_structure(spark: SparkSession, root: str) -> DataFrame:
    """Studies whose sheet lacks key variables or holds names cleaning would change."""
    return Q.check_structure(Tables(spark, root).coding_sheet)


def find_answer_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Questions answered twice in a session with different texts."""
    return Q.find_answer_conflicts(Tables(spark, root).answers)


def audit_recode(spark: SparkSession, root: str) -> DataFrame:
    """Counts per gender label in the raw attributes and in the stored recoded table."""
    raw = Tables(spark, root).participant_attributes
    recoded = checkpointed(raw.select(Q.recode_gender().alias("gender")), "recoded")
    return Q.audit_recode(raw, recoded)


def item_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of rating items within each study."""
    t = Tables(spark, root)
    return Q.item_correlation(stats.item_answers(t.answers, stats.rating_items(t.coding_sheet)))


def profile_items(spark: SparkSession, root: str) -> DataFrame:
    """Type, counts, range and first answers of every exported item."""
    return Q.profile_items(Tables(spark, root).answers)


def column_presence(spark: SparkSession, root: str) -> DataFrame:
    """Which studies export each item."""
    return Q.column_presence(Tables(spark, root).answers)


def coerce_answers(spark: SparkSession, root: str) -> DataFrame:
    """Numeric, missing and failed conversions per item."""
    return Q.coerce_answers(Tables(spark, root).answers)


def reverse_score_items(spark: SparkSession, root: str) -> DataFrame:
    """Reverse-scored answers of items marked as reversed."""
    t = Tables(spark, root)
    return Q.reverse_score(t.answers, t.coding_sheet)


def binarize_answers(spark: SparkSession, root: str) -> DataFrame:
    """Binary items as 1, 0 or null."""
    t = Tables(spark, root)
    return Q.binarize(t.answers, t.coding_sheet)


def sample_participants(spark: SparkSession, root: str, k: int = 10, seed: str = "42") -> DataFrame:
    """A reproducible sample of k participants per study."""
    a = Tables(spark, root).answers
    people = a.select("dataset_id", norm("participant").alias("participant")).distinct()
    return Q.sample_participants(people, k, seed)


def as_utc_instant(spark: SparkSession, c: str) -> Column:
    """A wall-clock timestamp read as a UTC time, whatever the session zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.from_utc_timestamp(F.col(c).cast("timestamp"), tz)


def late_loads_report(spark: SparkSession, root: str) -> DataFrame:
    """How late answers reach the store, per study."""
    a = A.distinct_answers(Tables(spark, root).answers)
    start = F.coalesce(as_utc_instant(spark, "answered_at"), as_utc_instant(spark, "sent_at"))
    delay_h = (F.unix_micros("loaded_at") - F.unix_micros(start)) / 3.6e9
    return (
        a.select("dataset_id", delay_h.alias("delay"))
        .groupBy("dataset_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay") > 24).alias("n_late"),
            F.max("delay").alias("max_delay_hours"),
        )
        .withColumn("share_late", F.col("n_late") / F.col("n_rows"))
    )


def study_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per study: publication, participants, sessions, items, reported items."""
    t = Tables(spark, root)
    a = t.answers
    per = a.groupBy("dataset_id").agg(
        F.count_distinct(norm("participant")).alias("n_participants"),
        F.count_distinct(norm("item")).alias("n_items"),
    )
    kept = A.resolve_duplicate_submissions(A.sessions(a).drop("n_rows"))
    sessions = kept.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_sessions"))
    rating = (
        t.coding_sheet.filter(F.col("variable_type") == "rating_scale")
        .groupBy("dataset_id")
        .agg(F.count_distinct("name").alias("n_rating_items"))
    )
    reported = (
        stats.Descriptives(a, t.coding_sheet).inclusion.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_reported"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        t.studies.select("dataset_id", (~is_blank("zenodo_doi")).alias("published"))
        .join(per, "dataset_id", "left")
        .join(sessions, "dataset_id", "left")
        .join(rating, "dataset_id", "left")
        .join(reported, "dataset_id", "left")
        .select(
            "dataset_id",
            "published",
            *[F.coalesce(c, zero).alias(c) for c in ("n_participants", "n_sessions", "n_items", "n_rating_items", "n_reported")],
        )
    )


def panel_findings(answers: DataFrame, coding_sheet: DataFrame, studies: DataFrame) -> DataFrame:
    """Every check's findings as (dataset_id, check, item, n, severity).

    Only findings are listed: scale checks that pass and participant counts
    that match are left out, so clean input gives no rows. All item checks read
    one stored table of the items' values, so the answers are scanned for it once.
    """
    warn = F.lit("warning")
    none = F.lit(None).cast("string")
    values = checkpointed(Q.item_values(answers), "item-values")
    parts = [
        Q.find_sentinels(values).select("dataset_id", F.lit("find_sentinels").alias("check"), "item", "n", warn.alias("severity")),
        Q.find_empty_items(values).select("dataset_id", F.lit("find_empty_items").alias("check"), "item", F.lit(1).cast("bigint").alias("n"), warn.alias("severity")),
        TL.repeated_keys(A.sessions(answers).drop("n_rows")).select("dataset_id", F.lit("count_repeated_answers").alias("check"), none.alias("item"), F.col("n_surplus").alias("n"), warn.alias("severity")),
        Q.check_participant_counts(answers, studies).filter(~F.col("matches")).select(
            "dataset_id", F.lit("check_participant_counts").alias("check"), none.alias("item"), F.col("observed").alias("n"), warn.alias("severity")
        ),
        Q.check_item_coverage(values, coding_sheet).select(
            "dataset_id", F.lit("check_item_coverage").alias("check"), F.col("name").alias("item"), F.lit(1).cast("bigint").alias("n"), warn.alias("severity")
        ),
        Q.check_scales(values, coding_sheet).filter(F.col("status") != "ok").select(
            "dataset_id", F.lit("check_scales").alias("check"), "item", F.col("n_distinct").alias("n"), warn.alias("severity")
        ),
        Q.check_structure(coding_sheet).filter(~F.col("ok")).select(
            "dataset_id",
            F.lit("check_structure").alias("check"),
            none.alias("item"),
            (F.size("missing") + F.size("unclean")).cast("bigint").alias("n"),
            F.lit("error").alias("severity"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_panel(spark: SparkSession, root: str) -> DataFrame:
    """All data checks of the panel in one findings table."""
    t = Tables(spark, root)
    return panel_findings(t.answers, t.coding_sheet, t.studies)


def write_panel(panel: DataFrame, findings: DataFrame, path: str) -> DataFrame:
    """Write the panel partitioned by study, leaving out studies with an error.

    Adaptive execution splits a large study over many tasks. Warnings never block; a study with a structural error is not written and
    is returned so the caller can report it. Only the written studies'
    partitions are replaced.
    """
    blocked = findings.filter(F.col("severity") == "error").select("dataset_id").distinct()
    (
        panel.join(F.broadcast(blocked), "dataset_id", "left_anti")
        .hint("rebalance", "dataset_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset_id")
        .parquet(path)
    )
    return blocked


def publish_panel(spark: SparkSession, root: str, panel_path: str) -> DataFrame:
    """Validate, then write the harmonised panel and its static table.

    Studies with a structural error are left out of the write and returned;
    the static participant table is written next to the panel.
    """
    t = Tables(spark, root)
    findings = panel_findings(t.answers, t.coding_sheet, t.studies)
    blocked = write_panel(harmonised_panel(t.answers), findings, panel_path)
    write_static_table(static_table(t.participant_attributes).join(blocked, "dataset_id", "left_anti"), panel_path)
    return blocked


def write_checked_panel(panel: DataFrame, coding_sheet: DataFrame, path: str) -> DataFrame:
    """Publish the panel rows of all studies without a structural error, as one version of a study table.

    Returns one row per study of the panel: whether it was written, its rows, and
    the ``missing`` and ``unclean`` names that held it back. A study that fails
    leaves what an earlier write stored for it as it was.
    """
    failed = Q.check_structure(coding_sheet).filter("not ok").drop("ok")
    none = F.array().cast("array<string>")
    gate = (
        panel.groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(failed, "dataset_id", "left")
        .select("dataset_id", F.col("missing").isNull().alias("written"), "n_rows", *[F.coalesce(c, none).alias(c) for c in ("missing", "unclean")])
    )
    StudyTable(panel.sparkSession, path, panel.schema).publish(replaced=panel.join(failed, "dataset_id", "left_anti"))
    return gate


def panel_write_gate(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Which studies a write of the harmonised panel holds back, and why."""
    t = Tables(spark, root)
    return write_checked_panel(checkpointed(harmonised_panel(t.answers), "harmonised"), t.coding_sheet, path or work_dir(spark, "panel"))
