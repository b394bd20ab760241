"""Finished studies are released with their panel and metadata document, others keep what they had."""

import json
import os

import pytest

from beepframe.plans import release
from beepframe.sources.tables import Tables
from beepframe.sources.versions import StudyTable
from builders import answers, coding_sheet, ts

SQL = os.path.join(os.path.dirname(release.__file__), "sql")


def _stated(con, name):
    with open(os.path.join(SQL, f"{name}.sql")) as f:
        con.execute(f"CREATE TABLE {name} AS {f.read()}")


def test_a_blocked_study_keeps_its_last_release(spark, data_root, tmp_path):
    studies = Tables(spark, os.path.join(data_root, "sf0.001")).studies
    ids = [r[0] for r in studies.where("done = '1'").select("dataset_id").orderBy("dataset_id").limit(2).collect()]
    docs = spark.createDataFrame([], "file_name string, raw string")
    names = [(d, i, n, "", "", "") for d in ids for i, n in enumerate(["id", "day", "beep", "calm"], 1)]

    def run(value, sheet):
        rows = [(ids[0], "p", "s", "calm", value, ts(1), ts(1), True)]
        out = release.release(answers(spark, rows), studies, coding_sheet(spark, sheet), docs, str(tmp_path)).collect()
        panel = StudyTable(spark, f"{tmp_path}/panel", release.harmonised_panel(answers(spark, rows)).schema).read()
        return {r["dataset_id"]: r["status"] for r in out}, [r["value"] for r in panel.collect()]

    first, stored = run("3", names)
    assert (first[ids[0]], first[ids[1]], stored) == ("released", "no_data", [3.0])
    second, stored = run("4", names[1:])
    assert (second[ids[0]], stored) == ("blocked", [3.0])
