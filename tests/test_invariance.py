"""Results do not depend on partitioning or row order; repairs are idempotent."""

import os

from beepframe.operators import answers as A
from beepframe.operators import harmonise as H
from beepframe.operators import stats
from beepframe.operators import timeline as TL
from beepframe.sources.tables import Tables
from frames import rows


def _same(a, b, digits=9):
    assert rows(a.toPandas(), digits) == rows(b.toPandas(), digits)


def test_reports_ignore_partitioning(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    shuffled = t.answers.repartition(7).sortWithinPartitions("raw")
    base = stats.Descriptives(t.answers, t.coding_sheet, materialize=False).report()
    other = stats.Descriptives(shuffled, t.coding_sheet, materialize=False).report()
    _same(base, other)


def test_session_numbering_ignores_partitioning(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    a = A.sessions(t.answers).drop("n_rows")
    b = A.sessions(t.answers.repartition(5, "item")).drop("n_rows")
    _same(TL.gap_counter(a).select("session", "counter"), TL.gap_counter(b).select("session", "counter"))
    _same(TL.encode_first_seen(a), TL.encode_first_seen(b))


def test_recode_missing_is_idempotent(spark):
    df = spark.createDataFrame([("NA", float("nan")), ("", 1.0), ("x", None)], "s string, d double")
    once = H.recode_missing(df)
    _same(once, H.recode_missing(once))


def test_a_studys_report_does_not_depend_on_other_studies(spark, data_root):
    from pyspark.sql import functions as F

    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    everything = stats.Descriptives(t.answers, t.coding_sheet, materialize=False).report()
    study = everything.select("dataset_id").orderBy("dataset_id").first().dataset_id
    alone = stats.Descriptives(t.answers.filter(F.col("dataset_id") == study), t.coding_sheet, materialize=False).report()
    _same(everything.filter(F.col("dataset_id") == study), alone)
