"""Descriptive statistics on a worked case, with independent NumPy checks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from beepframe.operators import stats
from builders import coding_sheet, item_answers

# Worked case: three included participants, one without variance, one with
# too few answers and one whose answers are all missing codes.
WORKED = {
    "a": ["1", "2", "2", "3", "7"],
    "b": ["4", "4", "5", "5", "6", "7"],
    "c": ["1", "1", "2", "3", "3"],
    "d": ["9", "9", "9", "9", "9"],
    "e": ["0", "0", "0", "0"],
    "f": ["NA", "", " -99 ", "9999", None],
}


@pytest.fixture(scope="module")
def worked(spark):
    a = item_answers(spark, WORKED)
    sheet = coding_sheet(spark, [("0001", 1, "Mood", "rating_scale", "7", "affect")])
    return stats.Descriptives(a, sheet, materialize=False)


def test_eligibility_statuses(worked):
    got = {r.participant: (r.n, r.status) for r in worked.eligibility().collect()}
    assert got == {
        "a": (5, "included"),
        "b": (6, "included"),
        "c": (5, "included"),
        "d": (5, "insufficient_variance"),
        "e": (4, "too_few_obs"),
        "f": (0, "too_few_obs"),
    }


def test_inclusion_and_range(worked):
    inc = worked.inclusion.first()
    assert (inc.n_included, inc.n_excluded, inc.n_too_few, inc.n_insufficient) == (3, 3, 2, 1)
    r = worked.ranges.first()
    assert (r.scale_min, r.scale_max) == (1.0, 7.0)


def _skew(x):
    x = np.asarray(x, float)
    n = len(x)
    m = x.mean()
    m2, m3 = ((x - m) ** 2).mean(), ((x - m) ** 3).mean()
    return m3 / m2**1.5 * math.sqrt(n * (n - 1)) / (n - 2)


def test_person_moments_match_numpy(worked):
    got = {r.participant: r for r in worked.included.collect()}
    for p in "abc":
        x = np.array([float(v) for v in WORKED[p]])
        assert got[p].mean == pytest.approx(x.mean())
        assert got[p].sd == pytest.approx(x.std(ddof=1))
        assert got[p].skewness == pytest.approx(_skew(x))
    assert round(got["a"].sd, 4) == 2.3452 and round(got["b"].skewness, 4) == 0.6676


def test_floor_ceiling_and_modes(worked):
    props = {r.participant: (round(r.prop_floor, 4), round(r.prop_ceil, 4)) for r in worked.props.collect()}
    assert props == {"a": (0.2, 0.2), "b": (0.0, 0.1667), "c": (0.4, 0.0)}
    modes = {r.participant: r.modes for r in worked.included.collect()}
    assert modes == {"a": 1, "b": 1, "c": 2}


def test_icc_matches_worked_value(worked):
    r = worked.icc().first()
    assert round(r.icc, 4) == 0.4733 and r.icc_singular is False


def test_icc_ignores_shift_and_scale(spark):
    shifted = {p: [str(float(v) * 3 + 10) for v in vals] for p, vals in WORKED.items() if p in "abc"}
    a = item_answers(spark, shifted)
    sheet = coding_sheet(spark, [("0001", 1, "mood", "rating_scale", "7", "")])
    d = stats.Descriptives(a, sheet, materialize=False)
    base = stats.Descriptives(item_answers(spark, {p: WORKED[p] for p in "abc"}), sheet, materialize=False)
    assert d.icc().first().icc == pytest.approx(base.icc().first().icc, rel=1e-9)


def test_summary_and_density_grid(worked):
    s = {r.statistic: r for r in worked.summary().collect()}
    assert s["mean"].median == pytest.approx(3.0)
    assert s["mean"].iqr == pytest.approx(1.5833, abs=1e-4)
    g = {r.statistic: r for r in stats.density_grid(worked.summary()).collect()}
    assert g["mean"].h == pytest.approx(0.8537, abs=1e-4)
    assert (round(g["mean"].x_lo, 4), round(g["mean"].x_hi, 4)) == (-2.25, 8.8333)


def test_density_curve_matches_numpy(worked):
    curve = sorted(
        (r.point, r.x, r.y) for r in worked.curves().filter(F.col("statistic") == "mean").collect()
    )
    xs = np.array([np.mean([float(v) for v in WORKED[p]]) for p in "abc"])
    h = [r.h for r in stats.density_grid(worked.summary()).collect() if r.statistic == "mean"][0]
    assert len(curve) == 100
    for point, x, y in curve[::17]:
        expect = np.mean(np.exp(-0.5 * ((x - xs) / h) ** 2) / math.sqrt(2 * math.pi)) / h
        assert y == pytest.approx(expect, rel=1e-9)


def test_plateau_is_not_a_peak(spark):
    # p: two equal blocks; q: flat; r: two separated peaks; s: counts 2, 2, 1 have no strict peak.
    a = item_answers(
        spark,
        {
            "p": ["1", "1", "1", "7", "7", "7"],
            "q": ["1", "2", "3", "4", "5"],
            "r": ["1", "1", "2", "3", "3"],
            "s": ["2", "2", "3", "1", "1"],
        },
    )
    sheet = coding_sheet(spark, [("0001", 1, "mood", "rating_scale", "7", "")])
    d = stats.Descriptives(a, sheet, materialize=False)
    assert {r.participant: r.modes for r in d.person.collect()} == {"p": 1, "q": 1, "r": 2, "s": 1}


def test_person_dots_limit(spark):
    sheet = coding_sheet(spark, [("0001", 1, "mood", "rating_scale", "7", "")])
    for n, expect_arrays in ((150, True), (151, False)):
        people = {f"p{i:03d}": [str(1 + (i + j) % 5) for j in range(5)] for i in range(n)}
        d = stats.Descriptives(item_answers(spark, people), sheet, materialize=False)
        row = d.dots().first()
        assert (row.participants is not None) == expect_arrays
        if expect_arrays:
            assert row.participants == sorted(row.participants) and len(row.mean) == n


def test_reml_icc_matches_numpy(worked):
    got = stats.reml_icc(worked.included).first()
    groups = [np.array([float(v) for v in WORKED[p]]) for p in "abc"]
    n = np.array([len(g) for g in groups], float)
    m = np.array([g.mean() for g in groups])
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    N = n.sum()

    def loglik(rho):
        lam = rho / (1 - rho)
        w = n / (1 + n * lam)
        mu = (w * m).sum() / w.sum()
        q = ssw + (w * (m - mu) ** 2).sum()
        return -0.5 * ((N - 1) * math.log(q / (N - 1)) + np.log1p(n * lam).sum() + math.log(w.sum()))

    grid = np.linspace(0, 0.999, 20001)
    best = grid[np.argmax([loglik(r) for r in grid])]
    assert got.converged and got.icc == pytest.approx(best, abs=2e-4)


@pytest.mark.parametrize("shift", [0, 1_000_000])
def test_reml_icc_is_exact_far_from_zero(spark, shift):
    rng = np.random.default_rng(5)
    people = {f"p{i}": [str(shift + int(v)) for v in rng.integers(1, 6, 5 + i % 7) + i % 3] for i in range(12)}
    sheet = coding_sheet(spark, [("0001", 1, "mood", "rating_scale", "7", "")])
    got = stats.reml_icc(stats.Descriptives(item_answers(spark, people), sheet, materialize=False).included).first()
    groups = [np.array([float(v) for v in vs]) - shift for vs in people.values()]
    n, m = np.array([len(g) for g in groups], float), np.array([g.mean() for g in groups])
    ssw, total = sum(((g - g.mean()) ** 2).sum() for g in groups), n.sum()

    def slope(rho):
        def loglik(lam):
            w = n / (1 + n * lam)
            q = ssw + (w * (m - (w * m).sum() / w.sum()) ** 2).sum()
            return -0.5 * ((total - 1) * np.log(q) + np.log1p(n * lam).sum() + np.log(w.sum()))

        # the imaginary part of a tiny complex step is the exact derivative
        return loglik(rho / (1 - rho) + 1e-30j).imag

    low, high = 0.0, 0.999
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    assert got.converged and got.icc > 0.01 and got.icc == pytest.approx(low, abs=1e-8)
