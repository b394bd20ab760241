"""Raw export files of every layout become one clean panel and a wide table per study."""

import os

from beepframe.plans import cleaning
from beepframe.sources.tables import CODING_COLUMNS, CODING_SHEET

# made-up export files: one per layout, a study that fails the structure check, and a stray copy
LINES = {
    "0001/export_a.csv": ["ID;Day;Beep;How calm?;Calm", " P1 ;1;1; 2 ;6", "P1;1;1;9999;NA", "", "p2;x;2;3"],
    "0001/export_b.dat": ["P3 1.10 4 .", "P3 110 4 4", "P3 2.1 5"],
    "0001/export_c.txt": ["P4,3,1,5", "id,day,beep,#sad"],
    "0001/persons/u_at_x.csv": ['Survey Creation Date,"Calm"', '2021-03-08 09:00:00,"1"', "3/7/2021 9:05,2", "soon,3", "2021-03-08T08:00:00Z,4"],
    "0001/persons/copy/u_at_x.csv": ["Survey Creation Date,Calm", "2021-03-08 09:00:00,1"],
    "0002/export_d.csv": ["ID;Day;Beep;Calm", "P1;1;1;2"],
}


def lines_of(spark, files):
    return spark.createDataFrame([(f, i, line) for f, own in files.items() for i, line in enumerate(own, 1)], "file_name string, line_no int, line string")


def sheet_of(spark, rows):
    out = []
    for dataset, pos, name, more in rows:
        cells = dict.fromkeys(CODING_COLUMNS, "") | {"dataset_id": dataset, "name": name} | more
        out.append((dataset, pos, *[cells[c] for c in CODING_COLUMNS[1:]]))
    return spark.createDataFrame(out, CODING_SHEET)


def keys(study):
    return [(study, i, name, {}) for i, name in enumerate(["id", "day", "beep"], 1)]


def test_exports_of_every_layout(spark, tmp_path):
    reverse = {"transformation": "Reverse coded ", "answer_categories": "7"}
    sheet = sheet_of(spark, [*keys("0001"), ("0001", 4, "relaxed", {"description": "How calm?"}), ("0001", 5, "calm", reverse), *keys("0002")[:2]])
    path = str(tmp_path / "release")
    got = cleaning.release_exports(lines_of(spark, LINES), sheet, path)
    a, b, c, u = list(LINES)[:4]
    expected = [
        (a, 2, 4, "p1", 1, 1, "relaxed", 2.0), (a, 2, 5, "p1", 1, 1, "calm", 2.0),
        (a, 3, 4, "p1", 1, 1, "relaxed", None), (a, 3, 5, "p1", 1, 1, "calm", None),
        (a, 5, 4, "p2", None, 2, "relaxed", 3.0), (a, 5, 5, "p2", None, 2, "calm", None),
        (b, 1, 3, "p3", 1, 10, "v1", 4.0), (b, 1, 4, "p3", 1, 10, "v2", None), (b, 3, 3, "p3", 2, 1, "v1", 5.0),
        (c, 1, 4, "p4", 3, 1, "number_sad", 5.0),
        (u, 2, 2, "u@x", 2, 2, "calm", 7.0), (u, 3, 2, "u@x", 1, 1, "calm", 6.0),
        (u, 4, 2, "u@x", None, None, "calm", 5.0), (u, 5, 2, "u@x", 2, 1, "calm", 4.0),
    ]
    assert sorted((tuple(r)[1:] for r in got.collect()), key=str) == sorted(expected, key=str)
    assert os.listdir(f"{path}/panels") == ["0001"]
    wide = spark.read.parquet(f"{path}/panels/0001")
    assert wide.columns == [*cleaning.LINE_KEYS, "calm", "number_sad", "relaxed", "v1", "v2"]
    assert wide.where(f"file_name = '{a}' and line_no = 2").select("calm", "relaxed", "v1").collect() == [(2.0, 2.0, None)]
    assert wide.count() == 10
    assert [r["line"] for r in spark.read.parquet(f"{path}/malformed_lines").collect()] == ["P3 110 4 4"]
    assert [tuple(r) for r in spark.read.parquet(f"{path}/repeated_prompts").collect()] == [("0001", "p1", 1, 1, 2)]


def test_no_exports(spark, tmp_path):
    got = cleaning.release_exports(lines_of(spark, LINES).limit(0), sheet_of(spark, keys("0001")), str(tmp_path / "release"))
    assert got.count() == 0 and os.path.isdir(tmp_path / "release")
