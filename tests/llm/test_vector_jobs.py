"""Clusters, exact search and hard negatives against brute force, on small tables with odd rows."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from beepframe.llm import blocks, cell_search, hard_negatives, pivot_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, place string"


def table(spark, n, dim, seed, common=0):
    """Made-up vectors around a few centres, with a common one, repeated rows, and odd rows that take no part."""
    r = np.random.default_rng(seed)
    centres = r.standard_normal((5, dim))
    x = (centres[r.integers(0, 5, n)] + 0.7 * r.standard_normal((n, dim))).astype(np.float32) / 4
    x[10 : 10 + common] = x[10]
    rows = [(i, v.tolist(), int(r.integers(0, 4)), "a", "b") for i, v in enumerate(x)]
    rows += rows[3:6]
    bad = [None, [], [None] * dim, [float("nan")] * dim, [float("inf")] * dim]
    odd = [(10_000 + 50 * i, v, 1, None, None) for i, v in enumerate(bad)] + [(None, x[0].tolist(), 1, None, None), (20_000, [0.5, 0.25], 1, None, None)]
    return rows, spark.createDataFrame(rows + odd, SCHEMA).repartition(3)


def whole(rows, scale):
    return np.array([r[0] for r in rows]), np.floor(scale * np.array([r[1] for r in rows], float)).astype(int)


@pytest.fixture
def small_blocks(monkeypatch):
    """Many blocks and runs even for small tables."""
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 60)
    monkeypatch.setattr(blocks, "RUN", 2)


@pytest.mark.parametrize("common", [0, 150])
def test_highest_scores_equal_brute_force(spark, small_blocks, common):
    rows, df = table(spark, 400, 16, 1, common)
    ids, x = whole(rows, 64)
    got = {}
    for r in cell_search.highest_scores(df, df.where("vec_id % 20 = 0"), k=7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q in range(0, 400, 20):
        s = x @ x[q]
        want = [i for i in np.lexsort([ids, -s]) if ids[i] != q][:7]
        assert sorted(got.pop(q)) == [(n, ids[i], s[i]) for n, i in enumerate(want, 1)]
    assert not got  # the two-component vector has no other of its length
    assert cell_search.highest_scores(df.limit(0), df).count() == 0
    assert cell_search.highest_scores(df, df.limit(0)).count() == 0


def test_zero_vectors_score_and_few_rows_give_all(spark):
    df = spark.createDataFrame([(0, [0.0, 0.0]), (2, [1.0, -1.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in cell_search.highest_scores(df, df.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 0), (0, 2, 2, 0)]


def test_components_too_large_for_whole_scores_fail(spark):
    df = spark.createDataFrame([(0, [1e30, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        cell_search.highest_scores(df, df).count()


def test_cell_search_reads_few_exact_vectors():
    r = np.random.default_rng(5)
    x = np.floor(64 * r.standard_normal((5000, 32)) / 6).astype(np.int64)
    search = cell_search.CellSearch({"ids": np.arange(20), "codes": x[:20]}, 10)
    search.see({"ids": np.arange(5000), "codes": x} | cell_search.approximate(x))
    assert search.read < 20 * 5000 / 5
    bounds = cell_search.upper_bounds(x[:20], cell_search.approximate(x))
    assert (bounds >= x[:20] @ x.T).all()


@pytest.mark.parametrize("common", [0, 150])
def test_hard_negatives_equal_brute_force(spark, small_blocks, common):
    rows, df = table(spark, 400, 16, 2, common)
    ids, x = whole(rows, 256)
    labels = np.array([r[2] for r in rows])
    got = sorted(tuple(r) for r in hard_negatives.hard_negatives(df, df.where("vec_id % 50 = 0")).collect())
    want = []
    for a in range(0, 400, 50):
        s = x @ x[a]
        order = np.lexsort([ids, -s])
        for p in [i for i in order if labels[i] == labels[a] and ids[i] != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * s[p] <= 100 * s[i] <= 95 * s[p]][:3]
            want += [(a, ids[p], n, ids[i], s[p], s[i]) for n, i in enumerate(near, 1)]
    assert want and got == sorted(want)


def test_hard_negatives_without_positives_or_labels(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.4], 2), (2, [1.0, 0.3], None), (50, [0.9, 0.5], 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(df, df.where("vec_id % 50 = 0")).count() == 0
    two = df.union(spark.createDataFrame([(3, [1.0, 0.5], 1)], df.schema))
    got = [tuple(r)[:4] for r in hard_negatives.hard_negatives(two, two.where("vec_id = 0")).collect()]
    assert got == [(0, 3, 1, 50)]  # row 1 scores 96 percent of the positive, too much


def test_intervals_hold_and_narrow():
    r = np.random.default_rng(6)
    x = np.floor(256 * r.standard_normal((3000, 48)) / 7).astype(np.int64)
    x[5] = 0
    low, high = hard_negatives.score_intervals(x[:40], hard_negatives.one_bit_codes(x))
    exact = x[:40] @ x.T
    assert (low <= exact).all() and (exact <= high).all()
    size = np.linalg.norm(x.astype(float), axis=1)
    assert np.median((high - low) / (np.outer(size[:40], size) + 1)) < 0.85  # without codes it would be 2


def plain_clusters(ids, x, k, rounds):
    """The same clusters, every distance computed."""
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))[:k]
    centroids = x[order]

    def near():
        d = ((x[:, None] - centroids[None]) ** 2).sum(2)
        return d.argmin(1), d.min(1)

    for _ in range(rounds):
        number, _ = near()
        centroids = np.array([x[number == j].sum(0) // (number == j).sum() if (number == j).any() else c for j, c in enumerate(centroids)])
    return *near(), centroids


@pytest.mark.parametrize(("n", "common", "rounds"), [(500, 0, 3), (500, 200, 3), (300, 0, 1), (300, 0, 0), (11, 0, 3)])
def test_clusters_equal_brute_force(spark, small_blocks, n, common, rounds):
    rows, df = table(spark, n, 8, 3, common)
    ids, x = whole(rows, 64)
    number, distance, centroids = plain_clusters(ids, x, 16, rounds)
    want = []
    for i, vec in enumerate(ids):
        name = hashlib.sha256(",".join(map(str, centroids[number[i]])).encode()).hexdigest()
        want.append((vec, number[i], distance[i], distance[number == number[i]].sum(), distance.sum(), name))
    got = pivot_clusters.clusters(df, length=8, rounds=rounds)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_clusters_of_nothing(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert pivot_clusters.clusters(df).count() == 0


def test_pivots_leave_out_far_centroids():
    r = np.random.default_rng(7)
    centres = r.integers(-300, 300, (10, 20))
    x = centres[r.integers(0, 10, 2000)] + r.integers(-20, 20, (2000, 20))
    pivots, centroids = centres + 3, centres - r.integers(0, 5, centres.shape)
    to_pivots = np.sqrt(((x[:, None] - pivots) ** 2).sum(2))
    bounds = pivot_clusters.lower_bounds(to_pivots, pivots, centroids)
    exact = ((x[:, None] - centroids) ** 2).sum(2)
    assert (bounds <= exact).all()
    number, distance, compared = pivot_clusters.assign(x, centroids, bounds)
    assert (number == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert compared < 2 * len(x)


@pytest.mark.parametrize(
    "job", [cell_search.highest_scoring_embeddings, hard_negatives.mined_embeddings, pivot_clusters.clustered_embeddings]
)
def test_jobs_on_stored_tables(spark, data_root, job):
    got = job(spark, os.path.join(data_root, "sf0.001"))
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet"))
    asked = {"highest_scoring_embeddings": 20, "mined_embeddings": 50, "clustered_embeddings": 1}[job.__name__]
    key = got.columns[0]
    assert got.select(key).distinct().count() == vectors.where(F.col("vec_id") % asked == 0).count()
