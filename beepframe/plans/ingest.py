"""Loading raw answers into the clean, de-duplicated answer store.

The store is Parquet partitioned by study. A full load replaces the studies
present in its input; daily loads are merged into a versioned table, whose
readers never see half a merge. Every write is computed from inputs that a
rerun reproduces exactly, so a rerun after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.operators.answers import distinct_answers
from beepframe.session import checkpointed, work_dir
from beepframe.sources.tables import ANSWERS, Tables
from beepframe.sources.versions import StudyTable

# Merges that a whole history of daily loads is cut into.
RUNS = 3
# Writes that a study's rows may be spread over before a merge writes the study anew.
MOST_WRITES = 30


def split_known(answers: DataFrame, studies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): rows whose dataset_id matches a study exactly, and the rest.

    Both sides keep each export row once and all columns unchanged. The
    study list is bounded by the number of studies and is broadcast.
    """
    known = F.broadcast(studies.select("dataset_id").distinct())
    rows = distinct_answers(answers)
    return rows.join(known, "dataset_id", "left_semi").select(*ANSWERS.fieldNames()), rows.join(
        known, "dataset_id", "left_anti"
    ).select(*ANSWERS.fieldNames())


def write_partitioned(rows: DataFrame, path: str) -> None:
    """Replace the written studies' partitions of a study-partitioned answer table.

    Rows are gathered by study, and adaptive execution splits a study that holds
    a large share of rows over as many tasks and files as its size asks for.
    """
    (
        rows.hint("rebalance", "dataset_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset_id")
        .parquet(path)
    )


def read_answer_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a study-partitioned answer table with its declared schema (ids stay text)."""
    return spark.read.schema(ANSWERS).parquet(path).select(*ANSWERS.fieldNames())


def ingest(answers: DataFrame, studies: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Store clean answers and quarantined rows; returns the clean rows."""
    clean, quarantine = split_known(answers, studies)
    write_partitioned(clean, clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return clean


def ingest_answers(spark: SparkSession, root: str) -> DataFrame:
    """Clean answers of known studies, each export row once, all columns unchanged."""
    t = Tables(spark, root)
    return split_known(t.answers, t.studies)[0]


def answer_table(spark: SparkSession, path: str) -> StudyTable:
    """The answer table that loads are merged into."""
    return StudyTable(spark, path, ANSWERS)


def _row_hash():
    return F.xxhash64(*[F.col(c) for c in ANSWERS.fieldNames()])


def merge_loads(spark: SparkSession, table_path: str, loads: DataFrame, order_col: str) -> None:
    """Upsert one or more loads into the stored table, keyed by answer_id.

    Later loads (by ``order_col``) replace earlier rows with the same
    answer_id, exactly as merging the loads one after another would. An answer
    belongs to the same study in every load.

    The stored side is read only as (answer_id, row hash) of the studies the
    loads touch, so a daily load never scans or rewrites the whole table. New
    rows are added as new files. Only studies where a stored answer arrives with
    other values, or whose rows are spread over more than ``MOST_WRITES`` writes,
    are written anew. All of it is published as one version: readers see the
    table before the merge or after it. Merging a load a second time, also after
    a failure, finds nothing new and changes nothing.
    """
    table = answer_table(spark, table_path)
    latest = (
        loads.groupBy("answer_id")
        .agg(F.max_by(F.struct(*ANSWERS.fieldNames()), F.col(order_col)).alias("_r"))
        .select("_r.*")
    )
    held = table.writes()
    if not held:
        table.publish(added=latest)
        return
    touched = F.broadcast(latest.select("dataset_id").distinct())
    stored = table.read().join(touched, "dataset_id", "left_semi").select("answer_id", _row_hash().alias("_stored"))
    compared = latest.withColumn("_new", _row_hash()).join(stored, "answer_id", "left").filter("_stored is null or _stored != _new")
    news = checkpointed(compared, "merge-news")
    # study ids only: bounded by the number of studies
    arrived = news.groupBy("dataset_id").agg(F.count("_stored").alias("n_changed")).collect()
    anew = [r["dataset_id"] for r in arrived if r["n_changed"] or len(held.get(r["dataset_id"], [])) >= MOST_WRITES]
    is_anew = F.col("dataset_id").isin(anew)
    current = table.read(studies=anew).join(news.select("answer_id"), "answer_id", "left_anti")
    table.publish(
        added=news.filter(~is_anew) if len(anew) < len(arrived) else None,
        replaced=current.unionByName(news.filter(is_anew).select(*ANSWERS.fieldNames())) if anew else None,
    )


def utc_date(c: str):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))


def merge_answers_into_panel(spark: SparkSession, root: str) -> DataFrame:
    """Merge the daily loads (UTC date of loaded_at) into a new answer table, in date order.

    A history of loads is caught up in ``RUNS`` merges of neighbouring days, each
    day whole in one of them, which gives the same table as merging every day
    alone; the table then holds one row per distinct answer_id.
    """
    loads = Tables(spark, root).answers.withColumn("_load", utc_date("loaded_at"))
    day = F.unix_date("_load").cast("double")
    edges = loads.select(day.alias("d")).approxQuantile("d", [i / RUNS for i in range(1, RUNS)], 0.01)
    bounds = [-float("inf"), *sorted(set(edges)), float("inf")]
    path = work_dir(spark, "answer-table")
    for low, high in zip(bounds, bounds[1:]):
        merge_loads(spark, path, loads.filter((day > low) & (day <= high)), "_load")
    return answer_table(spark, path).read()
