"""Jobs on prompts and sessions: duplicates, time indexing, ids and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beepframe.functions.columns import answer_value, norm, whole_number
from beepframe.operators import answers as A
from beepframe.operators import timeline as TL
from beepframe.operators.ranking import rank_within
from beepframe.operators.skew import salted_join
from beepframe.sources.tables import Tables

SESSION_KEY = A.SESSION_KEY


def _sessions(spark: SparkSession, root: str, with_rows: bool = False) -> DataFrame:
    s = A.sessions(Tables(spark, root).answers)
    return s if with_rows else s.drop("n_rows")


def _int_text(c: str):
    return whole_number(c, "bigint")


def flag_duplicate_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that submit the same prompt as another, with group size and position."""
    out = A.flag_duplicate_submissions(_sessions(spark, root, with_rows=True))
    return out.withColumn("position", F.col("position").cast("int"))


def resolve_duplicate_submissions(spark: SparkSession, root: str) -> DataFrame:
    """One kept session per prompt."""
    return A.resolve_duplicate_submissions(_sessions(spark, root)).select(
        *SESSION_KEY, "sent_at", "finished"
    )


def study_day(spark: SparkSession, root: str) -> DataFrame:
    """Study day of every session, skipped days leaving gaps."""
    return TL.study_day(_sessions(spark, root)).select(*SESSION_KEY, "day")


def time_slot_beeps(spark: SparkSession, root: str) -> DataFrame:
    """Beep number from the wall-clock time the prompt was sent."""
    return _sessions(spark, root).select(*SESSION_KEY, TL.slot_of("sent_at").alias("beep"))


def slot_counter(spark: SparkSession, root: str) -> DataFrame:
    """Running prompt counter from study day and time-slot beep."""
    return TL.slot_counter(_sessions(spark, root)).select(*SESSION_KEY, "day", "beep", "counter")


def number_beeps(spark: SparkSession, root: str) -> DataFrame:
    """Sessions numbered within each participant's calendar day."""
    return TL.number_beeps(_sessions(spark, root)).select(
        *SESSION_KEY, "date", F.col("beep").cast("int")
    )


def fixed_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Day and beep from position in a balanced design, with a balance flag."""
    return TL.fixed_schedule(_sessions(spark, root), Tables(spark, root).studies)


def gap_counter(spark: SparkSession, root: str) -> DataFrame:
    """Counter rising by one within a date and by two across dates."""
    return TL.gap_counter(_sessions(spark, root)).select(*SESSION_KEY, "counter")


def observed_day(spark: SparkSession, root: str) -> DataFrame:
    """Observed dates numbered without gaps, with beeps within each date."""
    return TL.observed_day(_sessions(spark, root)).select(
        *SESSION_KEY, "day", F.col("beep").cast("int")
    )


def encode_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Participant codes 1..n per study by first appearance."""
    return TL.encode_first_seen(_sessions(spark, root))


def encode_sorted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Participant codes 1..n per study in sorted id order."""
    a = Tables(spark, root).answers
    people = a.select("dataset_id", norm("participant").alias("participant")).distinct()
    return TL.encode_sorted(people)


def day_from_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Days from enrolment (day 0) to each session, full outer on participant."""
    t = Tables(spark, root)
    anchors = t.enrolments.select(
        "dataset_id", norm("participant").alias("participant"), F.col("enrolled_at").alias("anchor_at")
    )
    return TL.day_from_anchor(_sessions(spark, root), anchors)


def count_repeated_answers(spark: SparkSession, root: str) -> DataFrame:
    """Surplus prompts per study sharing participant, day and beep."""
    return TL.repeated_keys(_sessions(spark, root))


def complete_prompt_grid(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder rows for missed prompts on a days x 4 counter grid."""
    t = Tables(spark, root)
    observed = TL.slot_counter(_sessions(spark, root)).filter(F.col("counter").isNotNull())
    sizes = t.studies.select("dataset_id", (_int_text("n_days") * TL.SLOTS_PER_DAY).cast("int").alias("size")).filter(
        F.col("size") >= 1
    )
    return TL.complete_grid(observed, sizes)


def participant_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Answered prompts against the prompts the study design schedules."""
    t = Tables(spark, root)
    kept = A.resolve_duplicate_submissions(_sessions(spark, root))
    per = kept.groupBy(*TL.PARTICIPANT).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count("answered").alias("n_answered"),
    )
    design = t.studies.select(
        "dataset_id", (_int_text("n_days") * _int_text("n_beeps_per_day")).alias("scheduled")
    )
    return per.join(F.broadcast(design), "dataset_id", "left").select(
        *TL.PARTICIPANT,
        "n_sessions",
        "n_answered",
        "scheduled",
        F.try_divide(F.col("n_answered").cast("double"), F.col("scheduled").cast("double")).alias("rate"),
    )


def harmonised_panel(answers: DataFrame) -> DataFrame:
    """Long answers to the harmonised panel (one value per session and item).

    Repeated submissions of a prompt are resolved first; ``day`` counts from
    the participant's earliest kept prompt date and ``beep`` numbers kept
    prompts within a date. Whole-participant minima are aggregated, never
    windowed, so a participant with a huge share of rows is not one task.
    """
    sess = A.resolve_duplicate_submissions(A.sessions(answers).drop("n_rows"))
    sess = sess.withColumn("_date", F.to_date("sent_at"))
    first = sess.groupBy(*TL.PARTICIPANT).agg(F.min("_date").alias("_first"))
    w = Window.partitionBy(*TL.PARTICIPANT, "_date").orderBy("sent_at", "session")
    indexed = (
        salted_join(sess.withColumn("beep", F.row_number().over(w).cast("int")), first, TL.PARTICIPANT, salt_from=["session"])
        .withColumn("day", (F.datediff("_date", "_first") + 1).cast("int"))
        .select(*SESSION_KEY, "day", "beep", "sent_at")
    )
    values = A.session_values(answers)
    return values.join(indexed, SESSION_KEY).select(
        *SESSION_KEY, "item", "day", "beep", "sent_at", "value"
    )


def harmonise_panel(spark: SparkSession, root: str) -> DataFrame:
    """The harmonised panel of every study."""
    return harmonised_panel(Tables(spark, root).answers)


def drop_sparse_prompts(spark: SparkSession, root: str, max_missing: int = 4) -> DataFrame:
    """Kept sessions with at most ``max_missing`` unanswered items."""
    panel = harmonise_panel(spark, root)
    return (
        panel.groupBy(*SESSION_KEY)
        .agg(F.count(F.lit(1)).alias("n_items"), F.count_if(F.col("value").isNull()).alias("n_missing"))
        .filter(F.col("n_missing") <= max_missing)
    )


def daily_items(coding_sheet: DataFrame) -> DataFrame:
    """Items the coding sheet marks as end-of-day (daily or daily diary)."""
    return (
        coding_sheet.filter(norm("assessment_type").isin("daily", "daily diary"))
        .select("dataset_id", norm("name").alias("item"))
        .distinct()
    )


def append_daily_beep(spark: SparkSession, root: str) -> DataFrame:
    """Move end-of-day items into an extra beep after each day's last prompt."""
    t = Tables(spark, root)
    panel = harmonised_panel(t.answers)
    daily = F.broadcast(daily_items(t.coding_sheet))
    last = panel.groupBy(*TL.PARTICIPANT, "day").agg((F.max("beep") + 1).alias("_extra"))
    momentary = panel.join(daily, ["dataset_id", "item"], "left_anti")
    moved = panel.join(daily, ["dataset_id", "item"], "left_semi").join(last, [*TL.PARTICIPANT, "day"])
    cols = ["dataset_id", "participant", "session", "day", "beep", "item", "value"]
    return momentary.select(*cols).unionByName(
        moved.select(
            "dataset_id",
            "participant",
            F.lit(None).cast("string").alias("session"),
            "day",
            F.col("_extra").cast("int").alias("beep"),
            "item",
            "value",
        )
    )


def pivot_answers_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per session with a map of item to its largest value.

    A map column, not one column per item, keeps the plan independent of
    how many items a corpus has; a repeated answer with a null value makes
    that item's value null (strict maximum).
    """
    a = A.normalised(Tables(spark, root).answers)
    per_item = a.groupBy(*SESSION_KEY, "item").agg(
        F.min("sent_at").alias("sent_at"),
        F.when(F.count_if(answer_value("raw").isNull()) == 0, F.max(answer_value("raw"))).alias("v"),
    )
    return per_item.groupBy(*SESSION_KEY).agg(
        F.min("sent_at").alias("sent_at"),
        F.map_from_entries(F.collect_list(F.struct("item", "v"))).alias("values"),
    )


def response_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from prompt to answer per participant: count, exact median and mean.

    Kept submissions with an answer time count. The median is picked by a
    distributed rank over (participant, latency), so a participant with a
    huge share of prompts is still spread over many tasks.
    """
    kept = A.resolve_duplicate_submissions(_sessions(spark, root)).filter(F.col("answered").isNotNull())
    lat = kept.select(
        *TL.PARTICIPANT,
        "session",
        ((F.unix_micros(F.col("answered").cast("timestamp")) - F.unix_micros(F.col("sent_at").cast("timestamp"))) / 1e6).alias("seconds"),
    )
    counts = lat.groupBy(*TL.PARTICIPANT).agg(F.count(F.lit(1)).alias("n_answered"), F.avg("seconds").alias("mean_seconds"))
    ranked = salted_join(rank_within(lat, TL.PARTICIPANT, ["seconds", "session"], name="_r"), counts, TL.PARTICIPANT, salt_from=["session"])
    lo = F.floor((F.col("n_answered") + 1) / 2)
    hi = F.ceil((F.col("n_answered") + 1) / 2)
    mid = ranked.groupBy(*TL.PARTICIPANT).agg(
        F.avg(F.when((F.col("_r") == lo) | (F.col("_r") == hi), F.col("seconds"))).alias("median_seconds")
    )
    return counts.join(mid, TL.PARTICIPANT).select(*TL.PARTICIPANT, "n_answered", "median_seconds", "mean_seconds")


def compliance_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per study and study day: active participants, prompts, answered prompts and their share.

    Days count from each participant's first kept prompt date, so the table
    shows how answering holds up over a study's days.
    """
    kept = A.resolve_duplicate_submissions(_sessions(spark, root)).withColumn("_date", F.to_date("sent_at"))
    first = kept.groupBy(*TL.PARTICIPANT).agg(F.min("_date").alias("_first"))
    days = salted_join(kept, first, TL.PARTICIPANT, salt_from=["session"]).withColumn(
        "day", (F.datediff("_date", "_first") + 1).cast("int")
    )
    return (
        days.groupBy("dataset_id", "day")
        .agg(
            F.count_distinct("participant").alias("n_participants"),
            F.count(F.lit(1)).alias("n_prompts"),
            F.count("answered").alias("n_answered"),
        )
        .withColumn("answered_share", F.col("n_answered") / F.col("n_prompts"))
    )
