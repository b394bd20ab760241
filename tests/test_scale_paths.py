"""The paths written for large or skewed data give the same answers as brute force."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beepframe.operators import similarity as S
from beepframe.operators import stats
from beepframe.operators.ranking import rank_within
from beepframe.plans import ingest as I
from beepframe.sources.tables import ANSWERS
from beepframe.streaming import answers as ST
from builders import answers, coding_sheet, item_answers, ts


def test_rank_within_hot_group(spark):
    # one group holds most rows, as a test device would
    rows = [("hot", i % 97, f"k{i:05d}") for i in range(3000)] + [("cold", i, f"c{i}") for i in range(5)] + [(None, 1, "n1"), (None, 0, "n0")]
    df = spark.createDataFrame(rows, "g string, v int, k string")
    got = {(r.g, r.k): r.rank for r in rank_within(df, ["g"], ["v", "k"], num_partitions=7).collect()}
    expect = {}
    for g in {"hot", "cold", None}:
        members = sorted((v, k) for gg, v, k in rows if gg == g)
        expect.update({(g, k): i + 1 for i, (v, k) in enumerate(members)})
    assert got == expect


def _brute(vectors, k=10):
    out = {}
    keys = [(d, n) for d, n, _ in vectors]
    m = np.array([v for _, _, v in vectors], float)
    s = m @ m.T
    for i, (d, n) in enumerate(keys):
        cand = [(-s[i, j], keys[j][0], keys[j][1]) for j in range(len(keys)) if keys[j][0] != d and s[i, j] > -1]
        out[(d, n)] = [(c[1], c[2]) for c in sorted(cand)[:k]]
    return out


def _vectors(spark, n=90, dim=8, studies=5, seed=3):
    rng = np.random.default_rng(seed)
    raw = rng.normal(size=(n, dim))
    raw /= np.linalg.norm(raw, axis=1, keepdims=True)
    vecs = [(f"{i % studies:04d}", f"item{i:03d}", [float(x) for x in raw[i].astype(np.float32)]) for i in range(n)]
    return vecs, spark.createDataFrame(vecs, "dataset_id string, variable_name string, embedding array<float>")


def test_blocked_neighbours_equal_brute_force(spark):
    vecs, df = _vectors(spark)
    got = {}
    for r in S.exact_neighbours(df, block_rows=16).orderBy("rank").collect():
        got.setdefault((r.dataset_id, r.variable_name), []).append((r.neighbor_dataset_id, r.neighbor_variable_name))
    assert got == _brute([(d, n, np.float32(v)) for d, n, v in vecs])


def test_single_study_has_no_neighbours(spark):
    df = spark.createDataFrame([("0001", "a", [1.0, 0.0]), ("0001", "b", [0.0, 1.0])], "dataset_id string, variable_name string, embedding array<float>")
    assert S.exact_neighbours(df).count() == 0
    items = df.withColumn("description", F.lit("made-up item"))
    lists = S.neighbour_lists(items, S.exact_neighbours(df)).collect()
    assert all(r.neighbors == [] for r in lists)


def test_approximate_neighbours_stay_in_other_studies(spark):
    vecs, df = _vectors(spark, n=120)
    approx = S.approximate_neighbours(df, chunk_rows=8).collect()
    assert all(r.neighbor_dataset_id != r.dataset_id for r in approx)
    assert max(r.rank for r in approx) <= 10


def test_merge_is_idempotent(spark):
    rows = [("0001", "p", f"s{i}", "x", str(i), ts(1 + i), ts(1 + i), True) for i in range(6)]
    a = answers(spark, rows).withColumn("_load", F.to_date("sent_at"))
    table = tempfile.mkdtemp(prefix="merge-") + "/table"
    day1 = a.filter(F.col("answer_id") <= 3)
    day2 = a.filter(F.col("answer_id") > 2)  # overlaps day 1 by one row
    I.merge_loads(spark, table, day1, "_load")
    I.merge_loads(spark, table, day2, "_load")
    first = sorted(I.answer_table(spark, table).read().collect())
    I.merge_loads(spark, table, day2, "_load")
    again = sorted(I.answer_table(spark, table).read().collect())
    assert first == again and len(first) == 6
    # a later load that changes a stored row replaces it, and only its study is rewritten
    fixed = day2.filter(F.col("answer_id") == 4).withColumn("raw", F.lit("7")).withColumn("_load", F.lit("2024-02-01").cast("date"))
    I.merge_loads(spark, table, fixed, "_load")
    rows = {r.answer_id: r.raw for r in I.answer_table(spark, table).read().collect()}
    assert len(rows) == 6 and rows[4] == "7" and rows[5] == "4"


def test_stream_restart_does_not_repeat_rows(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "arrivals")
    rows = [("0001", f"p{i % 3}", f"s{i}", "x", "1", ts(1 + i % 5), ts(1 + i % 5), True) for i in range(12)]
    rows += [("9999", "p0", "q1", "x", "1", ts(1), ts(1), True)]
    a = answers(spark, rows)
    copies = a.filter(F.col("answer_id") <= 4)  # made-up export copies of four rows
    studies = spark.createDataFrame([("0001",)], "dataset_id string")
    a.filter(F.col("answer_id") <= 6).unionByName(copies).coalesce(1).write.parquet(f"{src}/chunk=0000")
    for q in ST.start_answer_ingest(spark, f"{src}/*", studies, f"{base}/table", f"{base}/quarantine", f"{base}/progress"):
        q.awaitTermination()
    a.filter(F.col("answer_id") > 6).unionByName(copies).coalesce(1).write.parquet(f"{src}/chunk=0001")
    for q in ST.start_answer_ingest(spark, f"{src}/*", studies, f"{base}/table", f"{base}/quarantine", f"{base}/progress"):
        q.awaitTermination()
    got = I.read_answer_table(spark, f"{base}/table")
    assert got.count() == 12 and got.select("answer_id").distinct().count() == 12
    assert spark.read.schema(ANSWERS).parquet(f"{base}/quarantine").count() == 1


def test_hourly_stream_counts_late_rows(spark):
    base = tempfile.mkdtemp(prefix="hourly-")
    src = os.path.join(base, "arrivals")
    hour = dt.datetime(2024, 1, 1, 9, 15)
    rows = [("0001", f"p{i % 2}", f"s{i}", "x", "1", hour, hour, True) for i in range(4)]
    a = answers(spark, rows)
    a.filter(F.col("answer_id") <= 2).coalesce(1).write.parquet(f"{src}/chunk=0000")
    ST.start_hourly_counts(spark, f"{src}/*", f"{base}/counts", f"{base}/progress").awaitTermination()
    a.filter(F.col("answer_id") > 2).coalesce(1).write.parquet(f"{src}/chunk=0001")
    ST.start_hourly_counts(spark, f"{src}/*", f"{base}/counts", f"{base}/progress").awaitTermination()
    r = ST.hourly_counts(spark, f"{base}/counts").first()
    assert (r.n_answers, r.n_participants) == (4, 2)
    # fold the history into a snapshot, add a later batch, read snapshot + newer batch
    ST.snapshot_hourly_counts(spark, f"{base}/counts", f"{base}/snapshot")
    more = answers(spark, [("0001", "p9", "s9", "x", "1", hour, hour, True)]).withColumn("answer_id", F.lit(99).cast("bigint"))
    more.coalesce(1).write.parquet(f"{src}/chunk=0002")
    ST.start_hourly_counts(spark, f"{src}/*", f"{base}/counts", f"{base}/progress").awaitTermination()
    r = ST.hourly_counts(spark, f"{base}/counts", f"{base}/snapshot").first()
    assert (r.n_answers, r.n_participants) == (5, 3)


def test_stream_files_follow_studies_not_tasks(spark):
    base = tempfile.mkdtemp(prefix="stream-files-")
    rows = [(f"000{i % 2}", f"p{i}", f"s{i}", "x", "1", ts(1), ts(1), True) for i in range(400)]
    answers(spark, rows).coalesce(1).write.parquet(f"{base}/arrivals")
    studies = spark.createDataFrame([("0000",), ("0001",)], "dataset_id string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        for q in ST.start_answer_ingest(spark, f"{base}/arrivals", studies, f"{base}/table", f"{base}/quarantine", f"{base}/progress"):
            q.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    table = I.read_answer_table(spark, f"{base}/table")
    assert table.count() == 400 and len(table.inputFiles()) <= 2 * ST.FILES_PER_STUDY


def test_stream_batches_do_not_group_the_study_list(spark, capsys):
    base = tempfile.mkdtemp(prefix="stream-studies-")
    rows = [(s, "p", f"s{i}", "x", "1", ts(1), ts(1), True) for i, s in enumerate(["0001", "0001", "0002", None])]
    answers(spark, rows).coalesce(1).write.parquet(f"{base}/arrivals")
    studies = spark.createDataFrame([("0001",), ("0001",), (None,)], "dataset_id string")
    for q in ST.start_answer_ingest(spark, f"{base}/arrivals", studies, f"{base}/table", f"{base}/quarantine", f"{base}/progress"):
        q.awaitTermination()
        capsys.readouterr()
        q.explain()
        plan = capsys.readouterr().out
        assert "StreamingDeduplicate" in plan and "HashAggregate" not in plan
    assert sorted(r.answer_id for r in I.read_answer_table(spark, f"{base}/table").collect()) == [1, 2]
    assert sorted(r.answer_id for r in spark.read.schema(ANSWERS).parquet(f"{base}/quarantine").collect()) == [3, 4]


def test_hourly_stream_keeps_only_ids_and_keeps_them_on_disk(spark):
    base = tempfile.mkdtemp(prefix="hourly-state-")
    rows = [("0001", None if i == 3 else f" P{i % 2}", f"s{i}", "x", "1", ts(1), None if i == 4 else ts(1), True) for i in range(5)]
    answers(spark, rows).coalesce(1).write.parquet(f"{base}/arrivals")
    q = ST.start_hourly_counts(spark, f"{base}/arrivals", f"{base}/counts", f"{base}/progress")
    q.awaitTermination()
    (state,) = q.lastProgress["stateOperators"]
    assert state["operatorName"] == "dedupe" and any(k.startswith("rocksdb") for k in state["customMetrics"])
    r = ST.hourly_counts(spark, f"{base}/counts").first()
    assert (r.n_answers, r.n_participants) == (4, 2)


def test_descriptive_plan_has_no_row_udf_or_global_window(spark):
    a = item_answers(spark, {"a": ["1", "2", "3", "4", "5"], "b": ["2", "3", "4", "5", "6"]})
    sheet = coding_sheet(spark, [("0001", 1, "mood", "rating_scale", "7", "")])
    d = stats.Descriptives(a, sheet, materialize=False)
    plan = d.report()._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_item_checks_read_the_answers_once(spark, data_root):
    from beepframe.plans import quality

    plan = quality.validate_panel(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "answers.parquet" in line]
    assert scans and not any("raw:" in line for line in scans)  # the answers' texts were read before, for the table of values


def test_salted_join_equals_plain_join(spark):
    from beepframe.operators.skew import salted_join

    # one participant holds most sessions; one has no match on the small side
    big = spark.createDataFrame(
        [("0001", "hot", f"s{i}") for i in range(500)] + [("0001", "cold", "c1"), ("0001", "lone", "l1")],
        "dataset_id string, participant string, session string",
    )
    small = spark.createDataFrame(
        [("0001", "hot", 1), ("0001", "hot", 2), ("0001", "cold", 3)], "dataset_id string, participant string, v int"
    )
    for how in ("inner", "left"):
        plain = sorted(big.join(small, ["dataset_id", "participant"], how).collect())
        salted = sorted(salted_join(big, small, ["dataset_id", "participant"], how, salt_from=["session"]).collect())
        assert salted == plain


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), min_size=1, max_size=60),
    st.integers(1, 9),
)
def test_rank_within_matches_brute_force(spark, rows, parts):
    keyed = [(g, v, f"k{i:03d}") for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "g string, v int, k string")
    got = {r.k: r.rank for r in rank_within(df, ["g"], ["v", "k"], num_partitions=parts).collect()}
    expect = {}
    for g in {g for g, _, _ in keyed}:
        for i, (v, k) in enumerate(sorted((v, k) for gg, v, k in keyed if gg == g)):
            expect[k] = i + 1
    assert got == expect


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.integers(0, 6), min_size=0, max_size=12), min_size=1, max_size=4))
def test_quantiles_match_numpy(spark, groups):
    rows = [("0001", f"item{g}", f"p{i:03d}", "mean", float(v)) for g, vals in enumerate(groups) for i, v in enumerate(vals)]
    if not rows:
        return
    long = spark.createDataFrame(rows, "dataset_id string, item string, participant string, statistic string, v double")
    got = {r.item: r for r in stats.stat_summary(long).collect()}
    for g, vals in enumerate(groups):
        if not vals:
            continue
        r = got[f"item{g}"]
        assert r.n_values == len(vals)
        if len(vals) < 2:
            assert r.median is None and r.iqr is None
        else:
            q1, q2, q3 = np.percentile(np.array(vals, float), [25, 50, 75])
            assert r.median == pytest.approx(q2) and r.iqr == pytest.approx(q3 - q1)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40)), min_size=1, max_size=80),
    st.lists(st.tuples(st.sampled_from(["a", "b", "d"]), st.integers(0, 3)), min_size=0, max_size=6),
    st.sampled_from(["inner", "left"]),
)
def test_salted_join_matches_plain_join(spark, big_rows, small_rows, how):
    from beepframe.operators.skew import salted_join

    big = spark.createDataFrame([(k, f"s{i}", v) for i, (k, v) in enumerate(big_rows)], "k string, session string, v int")
    small = spark.createDataFrame(small_rows, "k string, w int") if small_rows else spark.createDataFrame([], "k string, w int")
    plain = sorted(big.join(small, ["k"], how).collect())
    salted = sorted(salted_join(big, small, ["k"], how, salt_from=["session"], salts=5).collect())
    assert salted == plain
