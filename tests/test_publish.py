"""Storing jobs write what they promise and return the rows of the plain jobs; wide exports become a panel."""

import datetime
import glob
import os

from pyspark.sql import functions as F

from beepframe.operators import quality as Q
from beepframe.operators import stats
from beepframe.plans import catalog, descriptives, ingest, publish, quality, reports, sessions, similarity
from beepframe.sources.tables import ANSWERS, Tables
from beepframe.sources.versions import StudyTable
from builders import coding_sheet


def _rows(df):
    return sorted(map(str, df.collect()))


def test_answers_and_quarantine_hold_every_export_row_once(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    clean = publish.store_answers(spark, root, str(tmp_path))
    assert _rows(clean) == _rows(ingest.ingest_answers(spark, root))
    aside = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() + aside.count() == Tables(spark, root).answers.select("answer_id").distinct().count()


def test_panel_is_stored_without_blocked_studies(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    panel = publish.store_panel(spark, root, str(tmp_path / "panel"))
    assert panel.count() == sessions.harmonise_panel(spark, root).count()
    blocked = {r.dataset_id for r in Q.check_structure(Tables(spark, root).coding_sheet).where("not ok").collect()}
    written = {os.path.basename(p).split("=")[1] for p in glob.glob(str(tmp_path / "panel" / "dataset_id=*"))}
    assert written == {r.dataset_id for r in panel.select("dataset_id").distinct().collect()} - blocked


def test_a_study_that_fails_keeps_its_earlier_panel(spark, tmp_path):
    panel = spark.createDataFrame([("0001", 1), ("0002", 2), ("0003", 3)], "dataset_id string, value int")
    names = [(s, n, name, "", "", "") for s in ("0001", "0002") for n, name in enumerate(["id", "day", "beep"], 1)]
    sheet = coding_sheet(spark, names)
    faulty = coding_sheet(spark, names[:5] + [("0002", 4, "Not Clean", "", "", "")])
    assert all(r["written"] for r in quality.write_checked_panel(panel, sheet, str(tmp_path)).collect())
    gate = {r["dataset_id"]: r for r in quality.write_checked_panel(panel.withColumn("value", F.lit(9)), faulty, str(tmp_path)).collect()}
    assert {s: r["written"] for s, r in gate.items()} == {"0001": True, "0002": False, "0003": True}
    assert (gate["0002"]["missing"], gate["0002"]["unclean"], gate["0003"]["missing"]) == (["beep"], ["Not Clean"], [])
    stored = StudyTable(spark, str(tmp_path), panel.schema)
    assert sorted(map(tuple, stored.read().collect())) == [("0001", 9), ("0002", 2), ("0003", 9)]


def test_reports_annotations_and_neighbours_are_stored(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    report = publish.store_item_reports(spark, root, str(tmp_path / "reports"))
    assert descriptives.item_index(spark, str(tmp_path / "reports")).count() == report.count()
    assert _rows(publish.store_annotations(spark, root, str(tmp_path / "sheet"))) == _rows(catalog.annotate_constructs(spark, root))
    assert spark.read.parquet(str(tmp_path / "sheet")).count() == Tables(spark, root).coding_sheet.count()
    edges = publish.store_similar_items(spark, root, str(tmp_path / "near"))
    assert _rows(edges) == _rows(similarity.find_similar_items(spark, root))
    lists = spark.read.json(str(tmp_path / "near" / "neighbors"))
    assert lists.select(F.sum(F.size("neighbors"))).first()[0] == edges.count()


def test_index_keeps_reports_of_earlier_runs(spark, tmp_path):
    at = [datetime.datetime(2020 + year, 6, 1, tzinfo=datetime.timezone.utc) for year in range(3)]

    def load(study, year, offset):
        """Made-up answers of four people, who vary more with every load."""
        sent = at[year].replace(tzinfo=None)
        return [
            (offset + 10 * p + i, study, f"p{p}", f"s{year}{i}", "calm", str(1 + (i + p * year) % 5), sent, sent, True, at[year])
            for p in range(4) for i in range(6)
        ]

    answers = spark.createDataFrame(load("0001", 0, 0) + load("0002", 0, 100) + load("0002", 1, 200) + load("0003", 2, 300), ANSWERS)
    sheet = coding_sheet(spark, [("0001", 1, "calm", "rating_scale", "5", "")]).drop("dataset_id")
    sheet = sheet.withColumn("dataset_id", F.explode(F.array(*[F.lit(s) for s in ("0001", "0002", "0003")])))
    store = str(tmp_path / "reports")

    def run(year):
        edges = [datetime.datetime(y, 1, 1, tzinfo=datetime.timezone.utc) for y in (year, year + 1)]
        reports.update_reports(answers, sheet, store, year, *edges)
        return {r["dataset_id"]: tuple(r)[1:] for r in reports.report_store(spark, store).read().collect()}

    first, second, third = run(2020), run(2021), run(2022)
    assert [sorted(s) for s in (first, second, third)] == [["0001", "0002"]] * 2 + [["0001", "0002", "0003"]]
    assert third["0001"] == first["0001"] and first["0001"][-2:] == (2020, 2020)
    assert third["0002"] == second["0002"] != first["0002"] and third["0002"][-2:] == (2020, 2021)
    assert run(2022) == third
    whole = stats.Descriptives(answers, sheet).report().select("dataset_id", "item", "n_included", "n_excluded", "icc").collect()
    assert {r["dataset_id"]: tuple(r)[1:] for r in whole} == {s: own[:-2] for s, own in third.items()}


def test_runs_over_a_history_read_the_answers_once(spark, tmp_path):
    at = [datetime.datetime(2020 + year, 1, 1, tzinfo=datetime.timezone.utc) for year in range(4)]
    year_end = datetime.timedelta(days=364, hours=23, minutes=59, seconds=59, microseconds=5)

    def row(key, study, person, raw, loaded, item=" Calm "):
        return key, study, person, "s", item, raw, None, None, True, loaded

    # Made-up answers: two loads of five people, copies that load again later, unknown ids, blanks and nulls.
    rows = [row(100 * y + 10 * p + i, "0001", f"P{p} ", str(i * (p + y) % 5), at[y] + year_end * (i % 2)) for y in (0, 1) for p in range(5) for i in range(6)]
    rows += [(*r[:-1], at[2]) for r in rows[:20]]
    rows += [row(None, "0001", "p1", "4", at[0]), row(901, "0001", None, "3", at[1]), row(902, None, "p1", "3", at[1])]
    rows += [row(903, "0001", "p8", None, at[0]), row(904, "0001", "p2", "1", None), row(905, "0002", "p1", "2", at[1], None), row(11, "0001", "p1", "2", at[1])]
    answers = spark.createDataFrame(rows, ANSWERS)
    sheet = coding_sheet(spark, [(s, 1, "calm", "rating_scale", "5", "") for s in ("0001", "0002")])
    counts = reports.YearlyCounts(answers, sheet)
    unreadable = answers.where(F.raise_error(F.lit("read again")).isNull())

    def run(year, name, *own):
        store = str(tmp_path / name)
        reports.update_reports(own[0], sheet, store, 2020 + year, at[year], at[year + 1], *own[1:])
        return _rows(reports.report_store(spark, store).read())

    for year in range(3):
        stored = run(year, "each", answers)
        assert len(stored) == 1 and run(year, "once", unreadable, counts) == stored


def test_studies_without_readable_documents(spark):
    docs = [("0001_a_b_metadata.json", "{}"), ("0002_c_metadata.json", '{"features": ['), ("0003.json", "{}"), ("0004_d.json", None)]
    found = stats.documented_studies(spark.createDataFrame(docs, "file_name string, raw string"))
    assert "0001" in {r[0] for r in found.collect()} and not {"0002", "0003", "0004"} & {r[0] for r in found.collect()}
    rows = spark.createDataFrame([("0002", " Day "), ("0002", "time_ms"), ("0002", "Daytime"), ("0002", "x")], "dataset_id string, item string")
    assert sorted(r["item"] for r in stats.observed_items(rows).collect()) == ["daytime", "x"]


def test_audit_reports_a_faulty_recode(spark):
    raw = spark.createDataFrame([("f",), ("F",), ("m",), ("diverse",), ("?",), (None,)], "gender string")
    right = raw.select(Q.recode_gender().alias("gender"))
    assert all(r["diff"] == 0 for r in Q.audit_recode(raw, right).collect())
    faulty = right.withColumn("gender", F.when(F.col("gender") != "diverse", F.col("gender")))
    assert {r.label: r["diff"] for r in Q.audit_recode(raw, faulty).collect()} == {"female": 0, "male": 0, "diverse": -1, None: 1}
