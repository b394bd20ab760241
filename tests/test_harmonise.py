"""Wide-export helpers, joins, reshaping and file readers on hand-built rows."""

import datetime as dt
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beepframe.functions.names import clean_name
from beepframe.operators import combine as J
from beepframe.operators import harmonise as H
from beepframe.operators.reshape import collapse_dummies
from beepframe.plans.catalog import normalize_annotation_json
from beepframe.sources import files as FS


@pytest.fixture(scope="module")
def wide(spark):
    # made-up export with a camel-case header, a repeated name and missing codes
    return spark.createDataFrame(
        [("1", "NA", 3.0, "a", float("nan")), ("2", "4", -99.0, ".", 2.0), ("3", "", 5.0, "b", None)],
        "ID string, HappyMood string, sad double, place string, energy double",
    )


def test_names_and_selection(wide):
    cleaned = H.clean_names(wide)
    assert cleaned.columns == ["id", "happy_mood", "sad", "place", "energy"]
    assert H.rename_columns(cleaned, {"sad": "place", "place": "sad"}).columns[2:4] == ["place", "sad"]
    assert H.rename_pattern(cleaned, r"_mood$", "").columns[1] == "happy"
    assert H.by_position(cleaned, [1, 3], ["a", "b"]).columns == ["a", "b"]
    assert H.matching_columns(cleaned, prefix="HAP", types=[type(cleaned.schema["sad"].dataType)]) == ["happy_mood", "sad", "energy"]
    assert H.relocate(cleaned, first=["place"], last=["id"]).columns == ["place", "happy_mood", "sad", "energy", "id"]
    assert H.select_columns(cleaned, exclude=["place"]).columns == ["id", "happy_mood", "sad", "energy"]
    with pytest.raises(KeyError):
        H.select_columns(cleaned, include=["nope"], strict=True)


def test_missing_values(wide):
    df = H.null_sentinels(H.recode_missing(H.clean_names(wide)))
    rows = sorted(df.collect())
    assert rows[0].happy_mood is None and rows[0].energy is None
    assert rows[1].sad is None and rows[1].place is None
    assert rows[2].happy_mood is None
    converted, failed = H.coerce_numeric(H.clean_names(wide), ["happy_mood", "place"])
    assert sorted(r.happy_mood for r in converted.collect() if r.happy_mood is not None) == [4.0]
    f = failed.first()
    assert (f.happy_mood, f.place) == (0, 2)  # '.' is a missing code, not a failure


def test_value_maps(spark):
    df = spark.createDataFrame([("yes", 1.0), ("no", 7.0), (None, None), ("maybe", 4.0)], "a string, x double")
    mapped = H.map_values(df, "a", {"yes": 1, "no": 0}, default=-1).collect()
    assert [r.a for r in mapped] == [1, 0, None, -1]
    assert [r.x for r in H.reverse_score(df, ["x"], 1, 7).collect()] == [7.0, 1.0, None, 4.0]
    assert [r.x for r in H.rescale(df, ["x"], mul=24).collect()] == [24.0, 168.0, None, 96.0]
    assert [r.b for r in H.binarize(df, "a", "yes", out="b").collect()] == [1, 0, None, 0]


@given(st.lists(st.one_of(st.none(), st.integers(min_value=1, max_value=7)), min_size=1, max_size=6))
@settings(max_examples=8, deadline=None)
def test_reverse_twice_is_identity(spark, values):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], "i int, x double")
    twice = H.reverse_score(H.reverse_score(df, ["x"], 1, 7), ["x"], 1, 7)
    assert [r.x for r in twice.orderBy("i").collect()] == [None if v is None else float(v) for v in values]


@given(st.text(max_size=20))
@settings(max_examples=200, deadline=None)
def test_clean_name_is_idempotent(text):
    once = clean_name(text)
    assert clean_name(once) == once


def test_strings_and_times(spark):
    df = spark.createDataFrame(
        [("3.10", "2021-3-7 9:05:00 extra", "20210307"), ("12.1", "3/7/2021 9:05", "2021-03-07 10:00"), (None, "junk", None)],
        "db string, t string, d string",
    )
    split = H.split_column(df, "db").collect()
    assert [(r.day, r.beep) for r in split] == [("3", "10"), ("12", "1"), (None, None)]
    times = df.select(H.parse_timestamp(F.col("t")).alias("ts"), H.parse_date(F.col("d")).alias("d")).collect()
    assert times[0].ts == dt.datetime(2021, 3, 7, 9, 5) and times[1].ts == dt.datetime(2021, 3, 7, 9, 5)
    assert times[2].ts is None and times[0].d == dt.date(2021, 3, 7) and times[1].d == dt.date(2021, 3, 7)
    assert H.clean_strings(df, "t", remove=r"\s*extra$").first().t == "2021-3-7 9:05:00"
    assert H.clean_strings(df, "t", extract=r"^(\d+)-").first().t == "2021"
    assert H.clean_strings(df, "t", extract=r"week (\d+)").first().t is None


def test_row_filters(spark):
    df = spark.createDataFrame([("1", None, None), ("2", 1.0, None), ("3", None, 2.0)], "id string, a double, b double")
    assert H.drop_empty_rows(df).count() == 2
    assert H.drop_sparse_rows(df, ["a", "b"], max_missing=1).count() == 2
    assert H.ensure_keys(df, day=1).select("day", "beep").first() == (1, None)


def test_joins_match_null_keys(spark):
    a = spark.createDataFrame([("1", None, "x"), ("2", 1, "y")], "id string, day int, v string")
    b = spark.createDataFrame([("1", None, "p"), ("3", 1, "q")], "id string, day int, v string")
    j = J.left_join(a, b, ["id", "day"]).collect()
    assert sorted((r.id, r.v_x, r.v_y) for r in j) == [("1", "x", "p"), ("2", "y", None)]
    f = J.full_join(a.drop("v"), b.drop("v"))
    assert f.count() == 3
    m = J.merge_measures([a, b.withColumnRenamed("v", "w")], ["id", "day"]).collect()
    assert len(m) == 3
    assert J.filter_by_membership(a, b, ["id"], keep=False).count() == 1


def test_stack_checks_types(spark):
    a = spark.createDataFrame([("1", 1.0)], "id string, x double")
    b = spark.createDataFrame([("2", "3")], "id string, x string")
    with pytest.raises(TypeError):
        J.stack([a, b])
    c = spark.createDataFrame([("3",)], "id string")
    out = J.stack([a, c], source_col="src", sources=["a", "c"]).collect()
    assert sorted((r.id, r.x, r.src) for r in out) == [("1", 1.0, "a"), ("3", None, "c")]


def test_pivot_round_trip(spark):
    wide = spark.createDataFrame([("p", 1, 3.0, None), ("q", 2, 5.0, 1.0)], "id string, beep int, happy double, sad double")
    long = J.pivot_longer(wide, ["id", "beep"], ["happy", "sad"], as_type="double")
    assert long.count() == 4
    back = J.pivot_wider(long, ["id", "beep"], "variable", "value", ["happy", "sad"])
    assert sorted(back.collect()) == sorted(wide.collect())
    panel, static = J.split_static(wide.withColumn("age", F.lit(30)), "id", ["age"])
    assert "age" not in panel.columns and static.count() == 2


def test_sets_sort_take(spark):
    a = spark.createDataFrame([("1",), ("2",)], "k string")
    b = spark.createDataFrame([("2",), ("3",)], "k string")
    only_a, only_b, both = J.compare_sets(a, b)
    assert (only_a.first().k, only_b.first().k, both.first().k) == ("1", "3", "2")
    df = spark.createDataFrame([(1, None), (2, 5)], "a int, b int")
    assert [r.a for r in J.sort_rows(df, ["b"]).collect()] == [2, 1]
    one = J.take_rows(a.unionByName(b), 2, seed="42", key="k").collect()
    assert one == J.take_rows(b.unionByName(a), 2, seed="42", key="k").collect()


def test_collapse_dummies(spark):
    df = spark.createDataFrame([(1, 0, 1), (0, 0, 0), (1, 1, 0)], "home int, work int, other int")
    got = [r.place for r in collapse_dummies(df, ["home", "work", "other"], "place").collect()]
    assert got == ["home", "0", "home"]


def test_file_readers(spark):
    base = tempfile.mkdtemp(prefix="files-")
    # made-up semicolon export with several missing tokens
    with open(os.path.join(base, "a.csv"), "w") as f:
        f.write("id;happy;sad\n1; 3 ;NA\n2;9999;\n")
    df = FS.read_delimited(spark, os.path.join(base, "a.csv"), sep=";", na=["", "NA", "9999"], schema=StructType.fromDDL("happy double"))
    assert sorted((r.id, r.happy, r.sad) for r in df.collect()) == [("1", 3.0, None), ("2", None, None)]
    corpus = os.path.join(base, "corpus")
    os.makedirs(corpus)
    with open(os.path.join(corpus, "0001_lee_ts.tsv"), "w") as f:
        f.write("id\tday\thappy\n1\t1\t4\n1\t2\tNA\n")
    with open(os.path.join(corpus, "0002_kim_ts.tsv"), "w") as f:
        f.write("happy\tid\n6\t2\n")
    rows = FS.read_corpus(spark, corpus).collect()
    got = sorted((r.dataset_id, r.author, r.id, r.row_id, r.item, r.value) for r in rows)
    assert got == [
        ("0001", "lee", "1", 2, "day", 1.0),
        ("0001", "lee", "1", 2, "happy", 4.0),
        ("0001", "lee", "1", 3, "day", 2.0),
        ("0001", "lee", "1", 3, "happy", None),
        ("0002", "kim", "2", 2, "happy", 6.0),
    ]
    cat = os.path.join(base, "catalog")
    os.makedirs(cat)
    with open(os.path.join(cat, "0001_lee_metadata.json"), "w") as f:
        f.write('{"dataset_id": "0001", "features": []}')
    assert FS.read_catalog(spark, cat).first().file_name == "0001_lee_metadata.json"


def test_more_helpers(spark):
    a = spark.createDataFrame([("1", "x", "y", "")], "id string, a string, a2 string, b string").toDF("id", "a", "a", "b")
    like = spark.createDataFrame([("1", "z")], "a string, id string")
    assert H.align_columns(a, like).collect() == [("x", "1")]
    blanks = spark.createDataFrame([("", "f"), (None, "g"), ("v", "h")], "x string, y string")
    assert [r.x for r in H.coalesce_blank(blanks, "x", "y").collect()] == ["f", "g", "v"]
    assert J.distinct_rows(blanks.unionByName(blanks), ["y"]).count() == 3
    times = spark.createDataFrame([("2021-03-07", "09:05", 0)], "d string, t string, s long")
    row = times.select(
        H.combine_date_time(F.col("d"), F.col("t")).alias("ts"), H.wall_clock(H.to_instant(F.col("s")), "Europe/Berlin").alias("w")
    ).first()
    assert row.ts == dt.datetime(2021, 3, 7, 9, 5) and row.w == dt.datetime(1970, 1, 1, 1, 0)
    presence = {r.column: r.tables for r in J.column_presence_of_tables({"p": blanks, "q": like}).collect()}
    assert presence["x"] == ["p"] and presence["id"] == ["q"]
    req = spark.createDataFrame([("0001",), ("0009",)], "dataset_id string")
    have = spark.createDataFrame([("0001",)], "dataset_id string")
    assert [r.dataset_id for r in FS.unknown_datasets(req, have).collect()] == ["0009"]


def test_writers_and_json_annotations(spark):
    base = tempfile.mkdtemp(prefix="write-")
    df = spark.createDataFrame([("0001", "p", None)], "dataset_id string, id string, v double")
    FS.write_table(df, os.path.join(base, "t"), fmt="tsv", partition_by=["dataset_id"])
    text = open([os.path.join(r, f) for r, _, fs in os.walk(os.path.join(base, "t")) for f in fs if f.endswith(".csv")][0]).read()
    assert text.splitlines() == ["id\tv", "p\tNA"]
    # made-up annotation records: one lacks columns, one has an extra field
    with open(os.path.join(base, "ann.json"), "w") as f:
        f.write('[{"dataset_id": "0001", "name": "calm", "extra": 1}, {"dataset_id": "0002", "name": "sad", "construct": "affect"}]')
    rows = normalize_annotation_json(spark, os.path.join(base, "ann.json")).collect()
    assert len(rows[0]) == 13 and {r.construct for r in rows} == {"", "affect"}


def test_participant_files_from_disk(spark):
    base = tempfile.mkdtemp(prefix="persons-")
    os.makedirs(os.path.join(base, "0001", "persons", "copy"))
    # made-up participant files, one stray copy in a deeper folder
    with open(os.path.join(base, "0001", "persons", "p1.csv"), "w") as f:
        f.write('Survey Creation Date,"How calm?"\n2021-03-07 09:05:00,4\n\n')
    with open(os.path.join(base, "0001", "persons", "copy", "p1.csv"), "w") as f:
        f.write('Survey Creation Date,"How calm?"\n2021-03-07 09:05:00,4\n')
    rows = FS.read_participant_files(spark, base).collect()
    assert [(r.dataset_id, r.participant, r.item, r.value, r.created) for r in rows] == [
        ("0001", "p1", "How calm?", 4.0, dt.datetime(2021, 3, 7, 9, 5))
    ]


def test_files_with_other_headers_are_aligned_by_name(spark, tmp_path):
    for name, text in {"a b.csv": "id,calm,sad\n1,2,3\n", "b.csv": "sad,id\n7,8\n", "c.csv": "id,calm,sad\n4,NA,6\n", "empty.csv": ""}.items():
        (tmp_path / name).write_text(text)
    got = FS.read_delimited(spark, str(tmp_path), schema=StructType.fromDDL("id int, calm double, sad double"))
    assert got.columns == ["id", "calm", "sad"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 2.0, 3.0), (4, None, 6.0), (8, None, 7.0)]


def test_daily_survey_takes_the_place_of_empty_rows(spark):
    # Made-up prompts: one evening has a survey, one none, and one study has no number of beeps.
    panel = [
        ("0001", "p", "s1", 1, 1, {"calm": 3.0}), ("0001", "p", None, 1, 3, None), ("0001", "p", "s2", 2, 3, {"calm": None}),
        ("0001", "p", None, 2, 3, {"calm": None}), ("0002", "q", "s3", 1, 1, {"calm": 1.0}),
    ]
    momentary = spark.createDataFrame(panel, "dataset_id string, participant string, session string, day int, beep int, values map<string,double>")
    daily = spark.createDataFrame(
        [("0001", "p", 1, {"slept": 8.0}), ("0002", "q", 1, {"slept": 6.0})], "dataset_id string, participant string, day int, values map<string,double>"
    )
    beeps = spark.createDataFrame([("0001", 2), ("0002", None)], "dataset_id string, beeps int")
    got = sorted(map(tuple, J.merge_daily_survey(momentary, daily, beeps).collect()), key=str)
    assert got == [
        ("0001", "p", 1, "daily", None, 3, 3, {"slept": 8.0}),
        ("0001", "p", 1, "momentary", "s1", 1, 1, {"calm": 3.0}),
        ("0001", "p", 2, "momentary", "s2", 3, 6, {"calm": None}),
        ("0002", "q", 1, "daily", None, None, None, {"slept": 6.0}),
        ("0002", "q", 1, "momentary", "s3", 1, None, {"calm": 1.0}),
    ]
