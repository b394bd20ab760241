"""Approximate jobs stay within their stated error of the exact answers."""

import bisect
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from beepframe.functions.columns import norm
from beepframe.operators import similarity as S
from beepframe.operators import stats
from beepframe.operators import suggest as SG
from beepframe.plans import approx as AP
from beepframe.plans import descriptives as D
from beepframe.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_approximate_neighbours_recall(spark, data_root, scale):
    t = Tables(spark, os.path.join(data_root, scale))
    vec = S.item_vectors(S.item_texts(t.metadata_docs), t.embedding_cache).cache()
    exact, approx = defaultdict(set), defaultdict(set)
    for r in S.exact_neighbours(vec).collect():
        exact[(r.dataset_id, r.variable_name)].add((r.neighbor_dataset_id, r.neighbor_variable_name))
    for r in S.approximate_neighbours(vec).collect():
        assert r.neighbor_dataset_id != r.dataset_id
        approx[(r.dataset_id, r.variable_name)].add((r.neighbor_dataset_id, r.neighbor_variable_name))
    items = [k for k in exact if exact[k]]
    recall = sum(len(exact[k] & approx[k]) / len(exact[k]) for k in items) / len(items)
    assert recall >= 0.9


def test_approximate_quartiles_rank_error(spark, root):
    t = Tables(spark, root)
    values = defaultdict(list)
    for r in stats.observations(t.answers, t.coding_sheet).filter(F.col("value").isNotNull()).collect():
        values[(r.dataset_id, r.item)].append(r.value)
    for r in D.approx_item_quantiles(spark, root).collect():
        v = sorted(values[(r.dataset_id, r.item)])
        n = len(v)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = bisect.bisect_left(v, q), bisect.bisect_right(v, q)
            assert lo < hi, "a returned quantile is a value of the item"
            target = p * n
            assert min(abs(rank - target) for rank in range(lo, hi + 1)) <= 0.01 * n + 1


def test_approximate_distinct_counts(spark, root):
    a = Tables(spark, root).answers
    exact = {
        r.dataset_id: (r.p, r.s)
        for r in a.groupBy("dataset_id").agg(F.count_distinct(norm("participant")).alias("p"), F.count_distinct("session").alias("s")).collect()
    }
    for r in AP.approx_distinct_participants(spark, root).collect():
        p, s = exact[r.dataset_id]
        assert abs(r.participants_est - p) <= 0.05 * p and r.participants_est >= 1
        assert abs(r.sessions_est - s) <= 0.05 * s and r.sessions_est >= 1


def test_suggestions_beat_the_majority_label(spark, root):
    lab = SG.labelled_rows(Tables(spark, root).coding_sheet)
    odd = F.substring("dataset_id", -1, 1).isin("1", "3", "5", "7", "9")
    train, held_out = lab.filter(odd), lab.filter(~odd)
    predicted = SG.predict(SG.fit(train), held_out)
    accuracy = predicted.select(F.avg((F.col("predicted") == F.col("label_text")).cast("double"))).first()[0]
    top = train.groupBy("label_text").count().orderBy(F.desc("count"), "label_text").first()[0]
    baseline = held_out.select(F.avg((F.col("label_text") == top).cast("double"))).first()[0]
    assert accuracy >= baseline + 0.10


def test_clustered_search_on_a_large_catalog(spark):
    # made-up catalog: 6,000 unit vectors around 200 topics, spread over 50 studies
    import numpy as np

    rng = np.random.default_rng(11)
    n, dim, topics, studies = 6000, 32, 200, 50
    v = rng.normal(size=(topics, dim))[rng.integers(0, topics, size=n)] + 0.6 * rng.normal(size=(n, dim))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    rows = [(f"{i % studies:04d}", f"v{i:05d}", [float(x) for x in v[i].astype(np.float32)]) for i in range(n)]
    df = spark.createDataFrame(rows, "dataset_id string, variable_name string, embedding array<float>").cache()
    exact, approx = defaultdict(set), defaultdict(set)
    for r in S.exact_neighbours(df).collect():
        exact[(r.dataset_id, r.variable_name)].add(r.neighbor_variable_name)
    for r in S.approximate_neighbours(df).collect():
        approx[(r.dataset_id, r.variable_name)].add(r.neighbor_variable_name)
    recall = sum(len(exact[k] & approx[k]) / len(exact[k]) for k in exact) / len(exact)
    assert recall >= 0.9
