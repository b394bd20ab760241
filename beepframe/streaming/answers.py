"""Continuous ingestion of answers and live hourly counts.

Both jobs read a folder that receives answer files, in any order: a re-sent
or backfilled file may be years late. The stream therefore remembers every
answer_id it has passed on and never drops a row for its age. That state is
one id per answer, spread over the shuffle partitions and kept on the
executors' disks, so memory doesn't grow with it. Progress and state live in
the checkpoint folder, so a stopped job resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beepframe.functions.columns import norm
from beepframe.sources.tables import ANSWERS

#: Files that a batch writes for each study, at most: a large study is written by so many tasks.
FILES_PER_STUDY = 4
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, unless the session names a state store itself."""
    ours = {} if spark.conf.get(next(iter(STATE_SETTINGS)), "") else STATE_SETTINGS
    before = {k: spark.conf.get(k, "") for k in ours}
    try:
        for k, v in ours.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v else spark.conf.unset(k)


def answer_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Answers arriving as Parquet files; copies of a row are still in it."""
    return spark.readStream.schema(ANSWERS).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def start_answer_ingest(
    spark: SparkSession,
    source: str,
    studies: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> list[StreamingQuery]:
    """Append clean answers to a study-partitioned table; quarantine unknown studies.

    The file sink records every committed batch, so after a restart no batch
    is written twice and none is lost. Each of the two queries remembers only
    the ids that it writes. Rows are gathered by study before they are written,
    so the number of files follows the studies, not studies times tasks.
    """
    known = F.broadcast(studies.select("dataset_id"))
    rows = answer_stream(spark, source, files_per_batch)
    clean = rows.join(known, "dataset_id", "left_semi").select(*ANSWERS.fieldNames()).dropDuplicates(["answer_id"])
    unknown = rows.join(known, "dataset_id", "left_anti").select(*ANSWERS.fieldNames()).dropDuplicates(["answer_id"])
    by_study = clean.repartition("dataset_id", F.pmod(F.xxhash64("answer_id"), F.lit(FILES_PER_STUDY)))

    def start(df: DataFrame, path: str, name: str, partitioned: bool) -> StreamingQuery:
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
        if partitioned:
            w = w.partitionBy("dataset_id")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.outputMode("append").start()

    with state_on_disk(spark):
        return [start(by_study, table_path, "clean", True), start(unknown, quarantine_path, "quarantine", False)]


#: What a batch adds to an hour: the answers of each participant.
HOURLY_SCHEMA = "dataset_id string, window_start timestamp_ntz, participant string, n_answers bigint, batch_id bigint"


def _hour(c: str) -> Column:
    """The hour of a wall-clock time, whatever the session time zone."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))


def start_hourly_counts(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Answers and distinct participants per study and hour of answering.

    Every batch writes the new answers of each participant and hour, however
    late they load, to its own folder; a replayed batch overwrites the same
    folder, and ``hourly_counts`` adds the batches up.
    """
    rows = (
        answer_stream(spark, source, files_per_batch)
        .filter(F.col("answered_at").isNotNull())
        .select("answer_id", "dataset_id", _hour("answered_at").alias("window_start"), norm("participant").alias("participant"))
        .dropDuplicates(["answer_id"])
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("dataset_id", "window_start", "participant").agg(F.count("*").alias("n_answers"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    w = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return w.start()


def _hourly_parts(spark: SparkSession, out_path: str, snapshot_path: str | None) -> DataFrame:
    """What the batches wrote; with a snapshot, its rows and those of newer batches."""
    rows = spark.read.schema(HOURLY_SCHEMA).parquet(out_path)
    if snapshot_path:
        snap = spark.read.schema(HOURLY_SCHEMA).parquet(snapshot_path)
        upto = snap.agg(F.coalesce(F.max("batch_id"), F.lit(-1)).alias("_upto"))
        rows = rows.join(F.broadcast(upto), F.col("batch_id") > F.col("_upto")).drop("_upto").unionByName(snap)
    return rows


def hourly_counts(spark: SparkSession, out_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The current count of every hour, and the latest batch that changed it.

    With a snapshot (see ``snapshot_hourly_counts``) only batches newer than
    the snapshot are read, so a long-running stream does not make every read
    scan its whole history.
    """
    return _hourly_parts(spark, out_path, snapshot_path).groupBy("dataset_id", "window_start").agg(
        F.sum("n_answers").alias("n_answers"), F.count_distinct("participant").alias("n_participants"), F.max("batch_id").alias("batch_id")
    )


def snapshot_hourly_counts(spark: SparkSession, out_path: str, snapshot_path: str, previous: str | None = None) -> None:
    """Fold every batch written so far (and an earlier snapshot) into one table.

    Each row keeps the latest batch it came from, so later reads know which batch
    folders are newer than the snapshot.
    """
    parts = _hourly_parts(spark, out_path, previous).groupBy("dataset_id", "window_start", "participant")
    folded = parts.agg(F.sum("n_answers").alias("n_answers"), F.max("batch_id").alias("batch_id"))
    folded.write.mode("errorifexists").parquet(snapshot_path)
