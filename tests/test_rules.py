"""Edge cases of the harmonisation, quality and catalog rules on hand-built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from beepframe.functions.columns import answer_value
from beepframe.functions.names import clean_name, unique_names
from beepframe.operators import answers as A
from beepframe.operators import participants as P
from beepframe.operators import quality as Q
from beepframe.operators import timeline as TL
from beepframe.sources import catalog as docs_source
from builders import answers, coding_sheet, ts


def sessions_of(spark, rows):
    return A.sessions(answers(spark, rows)).drop("n_rows")


def test_missing_tokens_and_sentinels(spark):
    rows = [("0001", "p", f"s{i}", "mood", raw, ts(1), ts(1), True) for i, raw in enumerate(["NA", "", "-99", "na", " 5 ", "3,5"])]
    a = answers(spark, rows)
    vals = [r.v for r in a.orderBy("answer_id").select(answer_value("raw").alias("v")).collect()]
    assert vals == [None, None, None, None, 5.0, None]
    s = Q.find_sentinels(Q.item_values(a)).first()
    assert s.n == 3 and s.tokens == ["", "-99", "NA"]


def test_study_day_gaps_and_nulls(spark):
    rows = [
        ("0001", "p", "s1", "x", "1", ts(1, 10), ts(1, 10), True),
        ("0001", "p", "s2", "x", "1", ts(1, 12), ts(1, 12), True),
        ("0001", "p", "s3", "x", "1", ts(4, 10), ts(4, 10), True),
        ("0001", "q", "s4", "x", "1", ts(1, 10), ts(1, 10), True),
        ("0001", "q", "s5", "x", "1", ts(2, 10), None, None),
    ]
    s = sessions_of(spark, rows)
    lenient = {r.session: r.day for r in TL.study_day(s).collect()}
    assert lenient == {"s1": 1, "s2": 1, "s3": 4, "s4": 1, "s5": None}
    strict = {r.session: r.day for r in TL.study_day(s, skip_nulls=False).collect()}
    assert strict["s4"] is None and strict["s1"] == 1


def test_time_slots(spark):
    times = [(8, 59), (9, 0), (13, 0), (23, 29), (23, 30)]
    rows = [("0001", "p", f"s{i}", "x", "1", dt.datetime(2024, 1, 1, h, m), None, True) for i, (h, m) in enumerate(times)]
    got = {r.session: r.beep for r in sessions_of(spark, rows).select("session", TL.slot_of("sent_at").alias("beep")).collect()}
    assert [got[f"s{i}"] for i in range(5)] == [None, 1, 2, 4, None]


def test_gap_counter_and_observed_day(spark):
    rows = [
        ("0001", "p", "s1", "x", "1", ts(1, 9), None, True),
        ("0001", "p", "s2", "x", "1", ts(1, 15), None, True),
        ("0001", "p", "s3", "x", "1", ts(4, 9), None, True),
        ("0001", "q", "s4", "x", "1", ts(5, 9), None, True),
    ]
    s = sessions_of(spark, rows)
    assert {r.session: r.counter for r in TL.gap_counter(s).collect()} == {"s1": 1, "s2": 2, "s3": 4, "s4": 1}
    od = {r.session: (r.day, r.beep) for r in TL.observed_day(s).collect()}
    assert od == {"s1": (1, 1), "s2": (1, 2), "s3": (2, 1), "s4": (1, 1)}


def test_resolve_duplicate_submissions(spark):
    sent = ts(1, 9)
    rows = [
        # one prompt tried three times: unfinished, then two finished tries
        ("0001", "p", "a1", "x", "1", sent, ts(1, 9, 1), False),
        ("0001", "p", "a2", "x", "1", sent, ts(1, 9, 2), True),
        ("0001", "p", "a3", "x", "1", sent, ts(1, 9, 3), True),
        # a prompt tried twice, never finished: dropped
        ("0001", "p", "b1", "x", "1", ts(2, 9), ts(2, 9, 1), False),
        ("0001", "p", "b2", "x", "1", ts(2, 9), ts(2, 9, 2), None),
        # a lone unfinished try stays
        ("0001", "p", "c1", "x", "1", ts(3, 9), None, False),
    ]
    kept = {r.session for r in A.resolve_duplicate_submissions(sessions_of(spark, rows)).collect()}
    assert kept == {"a2", "c1"}


def test_detect_static_null_counts_as_value(spark):
    attrs = spark.createDataFrame(
        [("0001", "p", 1, "30", "f", 1.0, None), ("0001", "p", 2, None, "f", 1.0, None), ("0001", " P ", 3, "30", "f", 1.0, None)],
        "dataset_id string, participant string, wave int, age string, gender string, trait double, recorded_at timestamp_ntz",
    )
    got = {r.column: r.is_static for r in P.detect_static_columns(attrs).collect()}
    assert got == {"age": False, "gender": True, "trait": True}


def test_repeated_keys_ignore_null_beep(spark):
    rows = [("0001", "p", f"k{i}", "x", "1", ts(1, 10), ts(1, 10), True) for i in range(3)]
    rows += [("0001", "p", f"n{i}", "x", "1", ts(1, 7), ts(1, 7), True) for i in range(2)]
    sc = TL.slot_counter(sessions_of(spark, rows)).filter(F.col("day").isNotNull() & F.col("beep").isNotNull())
    c = sc.groupBy("dataset_id", "participant", "day", "beep").count().first()
    assert c["count"] - 1 == 2


def test_check_scales_statuses(spark):
    rows = []
    for item, vals in (("a", ["1", "2", "3", "4"]), ("b", ["1", "5"]), ("c", ["1.5", "9"])):
        rows += [("0001", "p", f"{item}{i}", item, v, ts(1), ts(1), True) for i, v in enumerate(vals)]
    sheet = coding_sheet(spark, [("0001", i, n, "rating_scale", "3", "") for i, n in enumerate("abc", 1)])
    got = {r.item: r.status for r in Q.check_scales(Q.item_values(answers(spark, rows)), sheet).collect()}
    assert got == {"a": "n_distinct_mismatch", "b": "range_mismatch", "c": "ok"}


def _docs(spark, docs):
    return spark.createDataFrame([(name, raw) for name, raw in docs], "file_name string, raw string")


def test_construct_pairs_schema_file_and_numeric_id(spark):
    docs = _docs(
        spark,
        [
            ("metadata_schema.json", '{"type": "object"}'),
            ("0136_z_metadata.json", json.dumps({"dataset_id": 136, "features": [{"name": "a", "construct": ""}, {"name": "b", "construct": " Mood"}]})),
            ("0140_y_metadata.json", json.dumps({"features": [{"name": "c", "construct": "x"}], "changelog": {}})),
        ],
    )
    got = sorted((r.file_name, r.pos, r.dataset_id, r.variable_name, r.construct) for r in docs_source.construct_pairs(docs).collect())
    assert got == [
        ("0136_z_metadata.json", 1, "136", "a", None),
        ("0136_z_metadata.json", 2, "136", "b", " Mood"),
        ("0140_y_metadata.json", 1, "0140", "c", "x"),
    ]


@pytest.mark.parametrize(
    "raw,clean",
    [("BDImean", "bd_imean"), ("Happy", "happy"), ("péze level", "peze_level"), ("Ørsted", "orsted"), ("1st", "x1st"), ("a#b", "a_number_b"), ("you&#39;ll", "you_number_39_ll"), ("5%", "x5_percent"), ("__x__", "x"), ("camelCase2Go", "camel_case2_go")],
)
def test_clean_name(raw, clean):
    assert clean_name(raw) == clean
    assert clean_name(clean) == clean


def test_unique_names():
    assert unique_names(["Happy", "happy", "HAPPY", "sad"]) == ["happy", "happy_2", "happy_3", "sad"]
    assert unique_names(["a", "a", "a_2", None]) == ["a", "a_2", "a_2_2", None]
    assert unique_names(["a", "a_2", "a"]) == ["a", "a_2", "a_2_2"]


def test_check_structure(spark):
    sheet = coding_sheet(spark, [("0001", 1, "id", "other", "", ""), ("0001", 2, "Day", "other", "", ""), ("0001", 3, "beep", "other", "", "")])
    r = Q.check_structure(sheet).first()
    assert (r.missing, r.unclean, r.ok) == (["day"], ["Day"], False)


def test_session_finished_is_three_valued_and(spark):
    rows = []
    for session, flags in {"t": [True, True], "f": [True, False], "n": [None, None], "m": [True, None]}.items():
        rows += [("0001", "p", session, f"i{j}", "1", ts(1 + len(rows)), None, flag) for j, flag in enumerate(flags)]
    got = {r.session: r.finished for r in sessions_of(spark, rows).collect()}
    assert got == {"t": True, "f": False, "n": None, "m": None}
