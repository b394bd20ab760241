"""Item reports that are kept current as answers arrive, and reports of studies without documents."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beepframe.operators import stats
from beepframe.plans.descriptives import write_item_reports
from beepframe.plans.ingest import utc_date
from beepframe.session import checkpointed, work_dir
from beepframe.sources.tables import Tables
from beepframe.sources.versions import StudyTable

RUN_FIELDS = [T.StructField("first_run", T.IntegerType()), T.StructField("last_run", T.IntegerType())]


def report_store(spark: SparkSession, path: str, schema: str | T.StructType = "dataset_id string, item string, n_included long, n_excluded long, icc double") -> StudyTable:
    """The store of flat item reports; each row also says which runs stored it first and last."""
    fields = schema.fields if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema).fields
    return StudyTable(spark, path, T.StructType([*fields, *RUN_FIELDS]))


def _year_start(c: str) -> Column:
    """The instant at which the UTC year of an instant began, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.trunc(utc_date(c), "year")).cast("long") * 86400)


class YearlyCounts:
    """What reports need of the answers, counted once by UTC year of loading.

    Reports as of the end of any year add up these counts, which are far fewer
    than the answers. An answer that was loaded again later counts from its first year.
    """

    def __init__(self, answers: DataFrame, coding_sheet: DataFrame):
        dated = answers.withColumn("loaded_at", _year_start("loaded_at"))
        obs = stats.item_answers(dated, stats.rating_items(coding_sheet), "loaded_at")
        self.participants = checkpointed(stats.study_participants(dated, "loaded_at"), "yearly-participants")
        self.freq = checkpointed(stats.frequencies(obs, by_load=True), "yearly-frequencies")

    def of(self, chosen: Column) -> dict[str, DataFrame]:
        """Participants and value frequencies over the chosen studies and years."""
        return {
            "participants": self.participants.where(chosen).select("dataset_id", "participant").distinct(),
            "freq": self.freq.where(chosen).groupBy(*stats.PERSON_KEY, "value").agg(F.sum("c").alias("c")),
        }


def update_reports(
    answers: DataFrame,
    coding_sheet: DataFrame,
    path: str,
    run: int,
    since: datetime.datetime,
    until: datetime.datetime,
    counts: YearlyCounts | None = None,
) -> None:
    """Replace the reports of the studies with answers loaded from ``since`` until before ``until``.

    A report covers all answers loaded before ``until``. Reports of other studies
    stay as they are, and all replaced ones appear at once. A run that failed or
    is repeated gives the same store. ``run`` names the run in the reports.
    With the ``counts`` of these answers, for runs that begin and end with a UTC
    year, the answers themselves are not read again.
    """
    spark = answers.sparkSession
    seen = F.col("loaded_at") < F.lit(until)
    loads = answers if counts is None else counts.participants
    # study ids only: bounded by the number of studies
    studies = [r[0] for r in loads.where(seen & (F.col("loaded_at") >= F.lit(since))).select("dataset_id").distinct().collect()]
    if not studies:
        return
    chosen = seen & F.col("dataset_id").isin(studies)
    report = stats.Descriptives(answers.where(chosen), coding_sheet, **(counts.of(chosen) if counts else {})).report()
    earlier = report_store(spark, path).read(studies=studies).select(*stats.ITEM_KEY, "first_run")
    dated = report.join(earlier, stats.ITEM_KEY, "left").withColumns(
        {"first_run": F.coalesce("first_run", F.lit(run)), "last_run": F.lit(run)}
    )
    report_store(spark, path, report.schema).publish(replaced=dated, studies=studies)


def _year(year: int) -> datetime.datetime:
    return datetime.datetime(year, 1, 1, tzinfo=datetime.timezone.utc)


def yearly_reports(spark: SparkSession, root: str, path: str | None = None, most_runs: int | None = None) -> StudyTable:
    """A report store after one run for each UTC year of loading, in order.

    With ``most_runs``, the first run covers all earlier years too.
    """
    t = Tables(spark, root)
    path = path or work_dir(spark, "item-reports")
    counts = YearlyCounts(t.answers, t.coding_sheet)
    seconds = counts.participants.select(F.unix_seconds("loaded_at").alias("s")).agg(F.min("s"), F.max("s")).first()
    if seconds[0] is not None:
        first, last = (datetime.datetime.fromtimestamp(s, datetime.timezone.utc).year for s in seconds)
        start = max(first, last - most_runs + 1) if most_runs else first
        for year in range(start, last + 1):
            update_reports(t.answers, t.coding_sheet, path, year, _year(first if year == start else year), _year(year + 1), counts)
    return report_store(spark, path)


def update_item_reports(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The index of a report store that yearly runs kept current, each for the studies with new answers."""
    return yearly_reports(spark, root, path).read().select("dataset_id", "item", "first_run", "last_run", "n_included", "n_excluded", "icc")


def index_of_stored_reports(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """(dataset_id, item) of all stored reports: those of the newest run, and those that earlier runs left."""
    return yearly_reports(spark, root, path, most_runs=2).read().select("dataset_id", "item")


def describe_undocumented_studies(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Item reports of the studies without a readable metadata document, stored beside the others.

    Without a document nobody has said which columns are ratings, so every exported
    item is described but those that record how a prompt went. Items that hold
    only text have no numbers and drop out.
    """
    t = Tables(spark, root)
    studies = t.studies.select("dataset_id").distinct().join(stats.documented_studies(t.metadata_docs), "dataset_id", "left_anti")
    answers = t.answers.join(studies, "dataset_id", "left_semi")
    run = stats.Descriptives(answers, items=stats.observed_items(answers))
    write_item_reports(run.documents(), path or work_dir(spark, "item-reports"))
    return run.report()
