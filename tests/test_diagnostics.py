import math

import numpy as np
import pytest

from panelcast.operators import diagnostics


def _pairs(spark, y, p, model="m"):
    return spark.createDataFrame([(model, float(a), float(b)) for a, b in zip(y, p)], "model string, y double, pred double")


def test_histogram_two_bins(spark):
    df = _pairs(spark, [0] * 5, [0, 1, 2, 3, 4])
    out = diagnostics.histogram(df, bins=2).orderBy("bin").collect()
    assert [r["count"] for r in out] == [2, 3]
    assert [r.density for r in out] == pytest.approx([0.2, 0.3])


def test_histogram_counts_sum_and_constant_input(spark):
    rng = np.random.default_rng(0)
    e = rng.normal(size=500)
    out = diagnostics.histogram(_pairs(spark, [0] * 500, e)).collect()
    assert sum(r["count"] for r in out) == 500 and len(out) == 60
    assert sum(r.density * (r.right - r.left) for r in out) == pytest.approx(1.0)
    flat = diagnostics.histogram(_pairs(spark, [1, 1], [3, 3])).orderBy("bin").collect()
    assert flat[0]["count"] == 2 and flat[0].density is None


def test_kde_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    e = rng.normal(2, 3, size=200)
    out = diagnostics.kde(_pairs(spark, [0] * 200, e)).orderBy("k").collect()
    h = e.std(ddof=1) * len(e) ** (-0.2)
    xs = np.linspace(e.min(), e.max(), 200)
    expected = [np.exp(-(((x - e) / h) ** 2) / 2).sum() / (len(e) * h * math.sqrt(2 * math.pi)) for x in xs]
    assert [r.x for r in out] == pytest.approx(xs)
    assert [r.density for r in out] == pytest.approx(expected, rel=1e-9)


def test_normal_fit(spark):
    e = np.array([-2.0, -1.0, 0.0, 1.0, 5.0])
    out = diagnostics.normal_fit(_pairs(spark, [0] * 5, e)).orderBy("k").collect()
    assert len(out) == 300 and out[0].x == pytest.approx(-2.0) and out[-1].x == pytest.approx(5.0)
    mu, sigma = e.mean(), e.std()
    x = out[10].x
    assert out[10].density == pytest.approx(math.exp(-((x - mu) ** 2) / (2 * sigma**2)) / (sigma * math.sqrt(2 * math.pi)))


def test_hexbin_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    y = rng.uniform(0, 100, 300)
    p = y + rng.normal(0, 10, 300)
    got = {(r.lattice, r.cu, r.cv): r["count"] for r in diagnostics.hexbin(_pairs(spark, y, p)).collect()}
    nx, ny = 60, 34
    expected: dict = {}
    for a, b in zip(y, p):
        u = nx * (a - y.min()) / (y.max() - y.min())
        v = ny * (b - p.min()) / (p.max() - p.min())
        ca = (float(np.round(u)), float(np.round(v)))
        cb = (math.floor(u) + 0.5, math.floor(v) + 0.5)
        da = (u - ca[0]) ** 2 + 3 * (v - ca[1]) ** 2
        db = (u - cb[0]) ** 2 + 3 * (v - cb[1]) ** 2
        key = (1, *ca) if da < db else (2, *cb)
        expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_top_weights_ties_and_copies(spark):
    rows = [(1, 0, "b", -2.0, 0.0, 1.0), (1, 1, "a", 2.0, 0.0, 1.0), (1, 2, "c", 0.0, 0.0, 1.0), (1, 2, "c", 0.0, 0.0, 1.0)]
    terms = spark.createDataFrame(rows, "model_id long, position int, term string, weight double, mean double, std double")
    out = diagnostics.top_weights(terms, k=25).orderBy("rank").collect()
    assert [(r.term, r.sign) for r in out] == [("a", 1), ("b", -1), ("c", 0)]


def test_recent_alerts(spark):
    from helpers import hour

    rows = [(1, hour(h), float(h), None if h == 3 else 40.0 - h) for h in range(6)]
    df = spark.createDataFrame(rows, "station_id long, ts timestamp, y double, pred double")
    out = diagnostics.recent_alerts(df, n=4).orderBy("ts").collect()
    assert len(out) == 4 and out[0].ts.hour == 2
    assert [r.peak for r in out] == [38.0, 3.0, 36.0, 35.0]
    assert [r.alert for r in out] == [True, False, True, False]


def test_kde_of_equal_residuals_has_no_density(spark):
    out = diagnostics.kde(_pairs(spark, [1] * 5, [2] * 5)).collect()
    assert len(out) == 200 and all(r.density is None for r in out)


def test_kde_moves_one_row_for_each_group_and_point(spark):
    """Kernels are summed in tasks: no row is repeated for every point of the curve."""
    rows = [("m", 0.0, p) for p in (1.0, 2.0, 4.0, None)]
    out = diagnostics.kde(spark.createDataFrame(rows, "model string, y double, pred double"))
    assert "Generate" not in out._jdf.queryExecution().executedPlan().toString()
    e, h = np.array([1.0, 2.0, 4.0]), np.std([1, 2, 4], ddof=1) * 4**-0.2
    first = out.orderBy("k").first()
    assert first.density == pytest.approx(np.exp(-(((1 - e) / h) ** 2) / 2).sum() / (4 * h * math.sqrt(2 * math.pi)))
