"""The robust smoother against a known curve with made-up gross outliers."""

import numpy as np

from courtside.operators.smoothing import lowess_at_values, lowess_grid


def test_lowess_follows_a_curve_and_ignores_outliers(spark):
    rng = np.random.default_rng(10)
    x = np.linspace(0, 10, 1500)
    y = np.sin(x) + rng.normal(0, 0.05, x.size)
    y[::50] += 10.0
    line = 3 * x - 1
    rows = [("s", float(a), float(b)) for a, b in zip(x, y)] + [("l", float(a), float(b)) for a, b in zip(x, line)]
    g = lowess_grid(spark.createDataFrame(rows, "curve string, x double, y double"), 0.1, 3, 21).toPandas()
    s = g[g.curve == "s"]
    assert np.max(np.abs(s.trend - np.sin(s.x))) < 0.05
    lg = g[g.curve == "l"]
    assert np.allclose(lg.trend, 3 * lg.x - 1, atol=1e-6)


def brute(x, y, span, passes=3):
    """The robust smoother straight from its definition, one point at a time."""
    weight, near = np.ones(len(x)), int(span * len(x))
    for left in range(passes, -1, -1):
        trend = {}
        for at in np.unique(x):
            h = np.sort(np.abs(x - at))[near - 1]
            w = np.where(np.abs(x - at) < h, (1 - (np.abs(x - at) / h) ** 3) ** 3, 0) * weight
            slope, level = np.polyfit(x - at, y, 1, w=np.sqrt(w))
            trend[at] = level
        off = np.abs(y - np.array([trend[v] for v in x]))
        share = off / (6 * np.median(off))
        weight = np.where(share < 1, (1 - share ** 2) ** 2, 0)
    return trend


def test_trend_at_every_value_equals_its_definition(spark):
    rng = np.random.default_rng(12)
    x = np.repeat(rng.choice(400, 90, replace=False), rng.integers(1, 6, 90)).astype(float)
    y = 200 + 10 * np.sin(x / 60) + rng.normal(0, 4, len(x))
    y[::40] += 300  # made-up wild games
    points = spark.createDataFrame(list(zip(x.tolist(), y.tolist(), strict=True)), "x double, y double")
    got = {r.x: r for r in lowess_at_values(points, 0.4).collect()}
    want = brute(x, y, 0.4)
    assert set(got) == set(want) and max(abs(got[k].trend - want[k]) for k in want) < 1e-6
    assert all(got[k].n == (x == k).sum() and np.isclose(got[k]["mean"], y[x == k].mean()) for k in want)
    assert lowess_at_values(points.limit(0)).count() == 0
    flat = lowess_at_values(spark.createDataFrame([(1.0, 5.0), (1.0, 7.0), (2.0, 6.0)], "x double, y double")).collect()
    assert sorted((r.x, r.trend) for r in flat) == [(1.0, 6.0), (2.0, 6.0)]
