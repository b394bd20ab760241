"""Time indexing of sessions: study days, beeps, counters and id codes.

Per-participant numbering is the classic hot spot: one test device can own
a large share of all sessions, and ``row_number().over(partitionBy(id))``
would sort all of them in one task. Every whole-participant quantity here is
therefore computed on a per-(participant, date) table, which the calendar
bounds (a participant has at most a few thousand dates), and joined back;
only windows keyed by participant *and* date touch session rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beepframe.operators.ranking import rank_within
from beepframe.operators.skew import salted_join

PARTICIPANT = ["dataset_id", "participant"]

# Half-open wall-clock slots [start, end) in minutes after midnight, beep 1..4.
SLOTS = [(9 * 60, 13 * 60), (13 * 60, 17 * 60), (17 * 60, 21 * 60), (21 * 60, 23 * 60 + 30)]
SLOTS_PER_DAY = 4


def study_day(sess: DataFrame, skip_nulls: bool = True) -> DataFrame:
    """Days since the participant's first answered date, plus one.

    With ``skip_nulls`` false, one missing date makes every day of that
    participant null, as a strict minimum would.
    """
    s = sess.withColumn("_date", F.to_date("answered"))
    first = s.groupBy(*PARTICIPANT).agg(
        F.min("_date").alias("_first"),
        F.count_if(F.col("_date").isNull()).alias("_nulls"),
    )
    day = F.datediff("_date", "_first") + 1
    if not skip_nulls:
        day = F.when(F.col("_nulls") == 0, day)
    return salted_join(s, first, PARTICIPANT, salt_from=["session"]).withColumn("day", day.cast("int")).drop("_date", "_first", "_nulls")


def slot_of(ts: str | Column) -> Column:
    """Beep number of the half-open time slot holding the wall-clock time, else null."""
    t = F.col(ts) if isinstance(ts, str) else ts
    minutes = F.hour(t) * 60 + F.minute(t)
    expr = None
    for beep, (start, end) in enumerate(SLOTS, start=1):
        cond = (minutes >= start) & (minutes < end)
        expr = F.when(cond, F.lit(beep)) if expr is None else expr.when(cond, F.lit(beep))
    return expr.cast("int")


def slot_counter(sess: DataFrame) -> DataFrame:
    """Study day (nulls skipped), slot beep and counter (day - 1) * 4 + beep."""
    return (
        study_day(sess)
        .withColumn("beep", slot_of("sent_at"))
        .withColumn("counter", ((F.col("day") - 1) * SLOTS_PER_DAY + F.col("beep")).cast("int"))
    )


def _with_date(sess: DataFrame) -> DataFrame:
    return sess.withColumn("date", F.to_date("sent_at"))


def number_beeps(sess: DataFrame) -> DataFrame:
    """Position of each session within its participant's calendar day."""
    w = Window.partitionBy(*PARTICIPANT, "date").orderBy("sent_at", "session")
    return _with_date(sess).withColumn("beep", F.row_number().over(w))


def date_positions(sess: DataFrame) -> DataFrame:
    """Sessions with ``beep`` (position within the date), ``day_rank`` (dense
    rank of the date) and ``before`` (sessions on earlier dates).

    The whole-participant part runs on one row per (participant, date).
    """
    dated = number_beeps(sess)
    per_day = dated.groupBy(*PARTICIPANT, "date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*PARTICIPANT).orderBy("date")
    per_day = per_day.withColumn("day_rank", F.row_number().over(w)).withColumn(
        "before",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return dated.join(per_day.drop("_n"), [*PARTICIPANT, "date"])


def gap_counter(sess: DataFrame) -> DataFrame:
    """Counter rising by 1 within a date and by 2 across a change of date."""
    p = date_positions(sess)
    counter = F.col("before") + F.col("beep") + F.col("day_rank") - 1
    return p.withColumn("counter", counter.cast("int"))


def observed_day(sess: DataFrame) -> DataFrame:
    """Observed dates numbered without gaps, and sessions within each date."""
    p = date_positions(sess)
    return p.withColumn("day", F.col("day_rank").cast("int"))


def fixed_schedule(sess: DataFrame, studies: DataFrame) -> DataFrame:
    """Day and beep from the session's position in a balanced design.

    ``k`` beeps per day and ``d`` days come from the study sheet; studies
    where either is not an integer are left out. ``balanced`` flags
    participants whose session count is exactly d * k.
    """
    design = studies.select(
        "dataset_id",
        F.trim("n_beeps_per_day").rlike(r"^[0-9]+$").alias("_k_ok"),
        F.trim("n_days").rlike(r"^[0-9]+$").alias("_d_ok"),
        F.trim("n_beeps_per_day").try_cast("bigint").alias("k"),
        F.trim("n_days").try_cast("bigint").alias("d"),
    ).filter(F.col("_k_ok") & F.col("_d_ok") & (F.col("k") > 0))
    p = date_positions(sess.join(F.broadcast(design.select("dataset_id")), "dataset_id", "left_semi"))
    totals = p.groupBy(*PARTICIPANT).agg(F.count(F.lit(1)).alias("_total"))
    r = F.col("before") + F.col("beep") - 1
    return (
        p.join(F.broadcast(design.select("dataset_id", "k", "d")), "dataset_id")
        .transform(lambda d: salted_join(d, totals, PARTICIPANT, salt_from=["session"]))
        .select(
            *PARTICIPANT,
            "session",
            (F.floor(r / F.col("k")) + 1).cast("int").alias("day"),
            (r % F.col("k") + 1).cast("int").alias("beep"),
            (F.col("_total") == F.col("d") * F.col("k")).alias("balanced"),
        )
    )


def encode_first_seen(sess: DataFrame) -> DataFrame:
    """Codes 1..n per study in order of first appearance (earliest sent_at)."""
    first = sess.groupBy(*PARTICIPANT).agg(F.min("sent_at").alias("_first"))
    return rank_within(first, ["dataset_id"], ["_first", "participant"], name="code").select(
        *PARTICIPANT, F.col("code").cast("bigint")
    )


def encode_sorted(participants: DataFrame) -> DataFrame:
    """Codes 1..n per study in ascending binary order of the id."""
    return rank_within(participants, ["dataset_id"], ["participant"], name="code").select(
        *PARTICIPANT, F.col("code").cast("bigint")
    )


def day_from_anchor(sess: DataFrame, anchors: DataFrame) -> DataFrame:
    """Days from each participant's anchor date (day 0) to each session.

    Sessions keep their row (day null without an anchor), and anchored
    participants without sessions get one row with session and day null.
    The sessions side is a salted left join, so a participant with a huge
    number of sessions is spread over many tasks; the participants without
    sessions come from an anti-join of the one-row-per-participant tables.
    """
    a = anchors.groupBy(*PARTICIPANT).agg(F.to_date(F.min("anchor_at")).alias("_anchor"))
    s = sess.select(*PARTICIPANT, "session", F.to_date("sent_at").alias("_d"))
    with_sessions = salted_join(s, a, PARTICIPANT, "left", salt_from=["session"]).select(
        *PARTICIPANT, "session", F.datediff("_d", "_anchor").cast("int").alias("day")
    )
    without = a.join(s.select(*PARTICIPANT).distinct(), PARTICIPANT, "left_anti").select(
        *PARTICIPANT, F.lit(None).cast("string").alias("session"), F.lit(None).cast("int").alias("day")
    )
    return with_sessions.unionByName(without)


def complete_grid(observed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Placeholder rows for every grid counter without an observed session.

    ``sizes`` gives the grid length per study. Observed counters outside the
    grid are kept and several sessions on one counter all appear.
    """
    people = observed.select(*PARTICIPANT).distinct()
    grid = people.join(F.broadcast(sizes), "dataset_id").select(
        *PARTICIPANT, F.explode(F.sequence(F.lit(1), F.col("size"))).alias("counter")
    )
    return observed.select(*PARTICIPANT, "counter", "session").join(
        grid, [*PARTICIPANT, "counter"], "full"
    ).select(*PARTICIPANT, F.col("counter").cast("int"), "session")


def repeated_keys(sess: DataFrame) -> DataFrame:
    """Surplus sessions per study sharing participant, study day and slot beep.

    Only sessions whose day and beep are both known count; a key seen c times
    adds c - 1. Keys are grouped first (map-side partial counts), then summed
    per study.
    """
    rows = slot_counter(sess).filter(F.col("day").isNotNull() & F.col("beep").isNotNull())
    keys = rows.groupBy(*PARTICIPANT, "day", "beep").agg(F.count(F.lit(1)).alias("c"))
    return (
        keys.groupBy("dataset_id")
        .agg(F.sum(F.col("c") - 1).alias("n_surplus"), F.count_if(F.col("c") > 1).alias("n_keys"))
        .filter(F.col("n_surplus") > 0)
    )
