"""Rows that arrive late, names of any script, quoted cells and merges that fail halfway."""

import datetime

import pytest
from pyspark.sql import functions as F
from beepframe.operators.ranking import rank_within
from beepframe.plans import ingest
from beepframe.session import work_dir
from beepframe.sources import versions
from beepframe.sources.tables import ANSWERS
from beepframe.streaming import answers as live


def answer(i, raw="1", day=1):
    t = datetime.datetime(2020, 1, day, 9)
    return (i, "0001", "p", "s", "item", raw, t, t, True, t)


def frame(spark, rows):
    return spark.createDataFrame(rows, ANSWERS)


def test_rank_with_other_columns_and_few_samples(spark):
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.range(600_000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("v"), "id")
        got = rank_within(df, ["g"], ["v"], num_partitions=16).groupBy("g").agg(F.countDistinct("rank").alias("n"), F.max("rank").alias("top")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [(r["n"], r["top"]) for r in got] == [(300_000, 300_000)] * 2


def test_a_file_that_arrives_late_is_stored_whole(spark):
    source, base = work_dir(spark, "arrivals"), work_dir(spark, "late")
    for rows in ([answer(1, day=20), answer(2, day=20)], [answer(3, day=28)], [answer(4, day=2), answer(1, day=20)]):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(source)
    studies = spark.createDataFrame([("0001",)], "dataset_id string")
    for q in live.start_answer_ingest(spark, source, studies, f"{base}/table", f"{base}/quarantine", f"{base}/progress"):
        q.awaitTermination()
    assert sorted(r["answer_id"] for r in ingest.read_answer_table(spark, f"{base}/table").collect()) == [1, 2, 3, 4]


def test_a_merge_is_seen_whole_or_not_at_all(spark, monkeypatch):
    path = work_dir(spark, "merged")
    table = ingest.answer_table(spark, path)

    def merge(*rows):
        ingest.merge_loads(spark, path, frame(spark, list(rows)).withColumn("_load", F.lit(1)), "_load")

    def stored(version=None):
        return {r["answer_id"]: r["raw"] for r in table.read(version).collect()}

    merge(answer(1), answer(2))
    reader = table.read()
    rename = versions.rename_new
    seen = []
    monkeypatch.setattr(versions, "rename_new", lambda *a: seen.append(stored()) or (_ for _ in ()).throw(OSError("made-up failure")))
    with pytest.raises(OSError):
        merge(answer(1, "7"), answer(3))
    # All files of the merge are written by then, but none belongs to the table yet.
    assert seen == [{1: "1", 2: "1"}] and stored() == {1: "1", 2: "1"} and table.version() == 1
    monkeypatch.setattr(versions, "rename_new", rename)
    merge(answer(1, "7"), answer(3))
    assert stored() == {1: "7", 2: "1", 3: "1"} and stored(1) == {1: "1", 2: "1"}
    assert {r["answer_id"]: r["raw"] for r in reader.collect()} == {1: "1", 2: "1"}  # opened before the merge
    merge(answer(1, "7"), answer(3))
    assert table.version() == 2


def test_a_study_in_many_writes_is_written_anew(spark, monkeypatch):
    monkeypatch.setattr(ingest, "MOST_WRITES", 2)
    path = work_dir(spark, "merged")
    for n in range(1, 5):
        ingest.merge_loads(spark, path, frame(spark, [answer(n)]).withColumn("_load", F.lit(n)), "_load")
    table = ingest.answer_table(spark, path)
    assert [len(w) for w in table.writes().values()] == [2] and table.read().count() == 4


def test_study_names_and_second_writers(spark, monkeypatch):
    table = versions.StudyTable(spark, work_dir(spark, "versions"), "dataset_id string, n int")
    assert table.read().count() == 0 and table.version() == 0
    names = ["0001", "0001 ", "a/b=%c", "é", None]
    rows = spark.createDataFrame([(s, n) for n, s in enumerate(names)], "dataset_id string, n int")
    table.publish(added=rows)
    assert sorted(map(str, table.read().collect())) == sorted(map(str, rows.collect()))
    table.publish(replaced=rows.where("n = 2").withColumn("n", F.lit(9)), studies=["0001"])
    assert sorted(r["n"] for r in table.read().collect()) == [1, 3, 4, 9]
    monkeypatch.setattr(table, "version", lambda: 1)  # a writer that started before the last version
    with pytest.raises(Exception, match="exists"):
        table.publish(added=rows)
