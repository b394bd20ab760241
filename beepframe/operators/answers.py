"""Answer-level building blocks: de-duplication, sessions and repeated submissions.

The raw export may hold the same row twice (same ``answer_id``) and may hold
one prompt submitted under two sessions. Every job starts from these
operators so the rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beepframe.functions.columns import answer_value, norm

SESSION_KEY = ["dataset_id", "participant", "session"]


def distinct_answers(answers: DataFrame) -> DataFrame:
    """Keep each export row once; copies share ``answer_id`` and every column."""
    return answers.dropDuplicates(["answer_id"])


def normalised(answers: DataFrame) -> DataFrame:
    """Participant ids and item labels trimmed and lower-cased."""
    return answers.withColumn("participant", norm("participant")).withColumn("item", norm("item"))


def sessions(answers: DataFrame) -> DataFrame:
    """One row per (dataset_id, participant, session).

    ``finished`` is the three-valued AND of the rows' flags: true only when
    every row says true, false when any row says false, and null when the
    rest are unreported;
    ``answered`` is the earliest answer time; ``n_rows`` counts distinct
    export rows. The aggregation is keyed by session, so a participant with
    a huge share of the rows is still spread over many tasks.
    """
    a = answers.withColumn("participant", norm("participant"))
    return a.groupBy(*SESSION_KEY).agg(
        F.min("sent_at").alias("sent_at"),
        finished_all().alias("finished"),
        F.min("answered_at").alias("answered"),
        F.count_distinct("answer_id").alias("n_rows"),
    )


def finished_all() -> Column:
    """Three-valued AND of the ``finished`` flags of a group's rows."""
    return (
        F.when(F.count_if(~F.col("finished")) > 0, F.lit(False))
        .when(F.count("finished") == F.count(F.lit(1)), F.lit(True))
        .otherwise(F.lit(None).cast("boolean"))
    )


def _prompt_window() -> Window:
    return Window.partitionBy("dataset_id", "participant", "sent_at")


def flag_duplicate_submissions(sess: DataFrame) -> DataFrame:
    """Group sessions that answer the same prompt and number them.

    The window is keyed by prompt, whose size is the number of tries of one
    prompt, so it stays small whatever the data size.
    """
    w = _prompt_window()
    ordered = w.orderBy(F.col("answered").asc_nulls_last(), F.col("session"))
    return (
        sess.withColumn("group_size", F.count(F.lit(1)).over(w))
        .withColumn("position", F.row_number().over(ordered))
        .withColumn("repeated", F.col("group_size") > 1)
        .select(
            "dataset_id", "participant", "session", "sent_at", "finished",
            "group_size", "position", "repeated", "n_rows",
        )
    )


def resolve_duplicate_submissions(sess: DataFrame) -> DataFrame:
    """Keep one session per prompt.

    A lone session stays whatever ``finished`` says. In a repeated group,
    unfinished tries are dropped and the earliest answered finished one is
    kept; a group without a finished session disappears.
    """
    w = _prompt_window()
    candidates = sess.withColumn("_size", F.count(F.lit(1)).over(w)).filter(
        (F.col("_size") == 1) | F.col("finished")
    )
    ordered = w.orderBy(F.col("answered").asc_nulls_last(), F.col("session"))
    return (
        candidates.withColumn("_rn", F.row_number().over(ordered))
        .filter(F.col("_rn") == 1)
        .drop("_rn", "_size")
    )


def session_values(answers: DataFrame) -> DataFrame:
    """Largest numeric answer per (session, item); missing codes are not numbers.

    A maximum ignores export copies, so no de-duplication shuffle is needed.
    """
    a = normalised(answers)
    return a.groupBy(*SESSION_KEY, "item").agg(F.max(answer_value("raw")).alias("value"))
