"""Exact quantiles against NumPy, also where histograms must be refined many times."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from beepframe.operators import quantiles


@pytest.mark.parametrize("few", [3, 50, 10_000])
def test_quantiles_equal_numpy(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW", few)
    monkeypatch.setattr(quantiles, "BINS", 8)
    r = np.random.default_rng(1)
    groups = {
        "normal": r.standard_normal(400),
        "ties": r.integers(0, 3, 300).astype(float),
        "one value": np.full(200, 2.5),
        "far apart": np.r_[r.standard_normal(200), 1e308, -1e308],
        "close": 1 + r.integers(0, 50, 200) * 2.0**-52,
        "single": np.array([7.0]),
        "pair": np.array([1.0, 2.0]),
    }
    rows = [(g, float(v)) for g, own in groups.items() for v in own]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    counts = df.groupBy("g").agg(F.count("v").alias("n_values"), F.min("v").alias("min_v"), F.max("v").alias("max_v"))
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {x["g"]: x["quantiles"] for x in quantiles.exact_quantiles(df, ["g"], "v", counts, shares).collect()}
    assert set(got) == set(groups)
    for g, own in groups.items():
        assert got[g] == pytest.approx(np.quantile(own, shares), rel=1e-12), g
