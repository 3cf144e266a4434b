"""Robust locally weighted linear smoothing (LOWESS) evaluated on a grid.

Cleveland's smoother fits, around each point, a line weighted by the tricube
of distance over the span's bandwidth, then re-weights points by the
bisquare of their residuals and refits a few times.  Here the fits are made
at a fixed grid of anchors per curve rather than at every row:

* bandwidths: the distance from an anchor that covers ``frac`` of the points,
  read from a fine histogram of x (one aggregate with a bounded result; the
  bandwidth is exact to within one histogram bin);
* each pass: rows are added up per curve and fine bin of x, with their weights,
  and the anchors' lines are solved on the driver from these sums;
* robustness: each row's residual against the interpolated curve gives its
  bisquare weight, with six times the median absolute residual as the scale.

No pass sorts, joins or gathers the rows; every pass is one aggregate.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.profile import exact_quantiles
from courtside.session import saved


def _bandwidths(lo: float, hi: float, counts: np.ndarray, anchors: np.ndarray, q: int) -> np.ndarray:
    """Smallest d with at least q points in [a - d, a + d], from binned counts (linear within bins)."""
    bins = len(counts)
    edges = np.linspace(lo, hi, bins + 1)
    cum = np.concatenate([[0.0], np.cumsum(counts)])

    def below(t):
        return float(np.interp(t, edges, cum))

    out = np.zeros(len(anchors))
    width = max(hi - lo, 1e-12)
    for j, a in enumerate(anchors):
        lo_d, hi_d = 0.0, 2.0 * width + 1e-12
        for _ in range(60):
            mid = 0.5 * (lo_d + hi_d)
            if below(a + mid) - below(a - mid) >= q:
                hi_d = mid
            else:
                lo_d = mid
        out[j] = max(hi_d, width / bins)
    return out


def _line(sw, swx, swy, swxx, swxy, a):
    if sw <= 0:
        return float("nan")
    den = sw * swxx - swx * swx
    if abs(den) <= 1e-12 * max(1.0, sw * swxx):
        return swy / sw
    slope = (sw * swxy - swx * swy) / den
    return (swy - slope * swx) / sw + slope * a


def _interp(curve: Column, x: Column, grids: dict) -> Column:
    """Value of each curve's anchor line at x (linear between anchors, flat beyond the ends)."""
    out = F.lit(None).cast("double")
    for name, (lo, step, fits) in grids.items():
        g = len(fits)
        arr = F.array(*[F.lit(float(v)) for v in fits])
        pos = (x - F.lit(lo)) / F.lit(step)
        k = F.least(F.greatest(F.floor(pos).cast("int"), F.lit(0)), F.lit(max(g - 2, 0)))
        frac = F.least(F.greatest(pos - k, F.lit(0.0)), F.lit(1.0))
        left, right = F.element_at(arr, k + 1), F.element_at(arr, F.least(k + 2, F.lit(g)))
        out = F.when(curve == F.lit(name), left + (right - left) * frac).otherwise(out)
    return out


def lowess_grid(long: DataFrame, frac: float = 2.0 / 3.0, iterations: int = 3, grid: int = 50,
                hist_bins: int = 4096) -> DataFrame:
    """(curve, anchor, x, trend) for every curve in ``long`` (columns curve, x, y).

    ``iterations`` counts the robustness passes after the first fit.
    """
    spark = long.sparkSession
    data = long.select("curve", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")).persist()
    stats = data.groupBy("curve").agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                                      F.count(F.lit(1)).alias("n"), F.avg(F.abs("y")).alias("ya")).collect()
    ranges = {r["curve"]: (float(r["lo"]), float(r["hi"]), int(r["n"])) for r in stats}
    y_size = {r["curve"]: float(r["ya"] or 0.0) for r in stats}
    bounds = F.lit(0)
    for name, (lo, hi, _) in ranges.items():
        w = max(hi - lo, 1e-12) / hist_bins
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(hist_bins - 1))
        bounds = F.when(F.col("curve") == F.lit(name), b).otherwise(bounds)
    hist = data.groupBy("curve", bounds.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
    counts = {name: np.zeros(hist_bins) for name in ranges}
    for r in hist:
        counts[r["curve"]][int(r["b"])] = r["c"]
    anchor_rows, grids = [], {}
    for name, (lo, hi, n) in ranges.items():
        a = np.linspace(lo, hi, grid) if hi > lo else np.array([lo])
        q = max(2, int(math.ceil(frac * n)))
        d = _bandwidths(lo, hi if hi > lo else lo + 1e-12, counts[name], a, q)
        anchor_rows += [(name, int(k), float(a[k]), float(d[k])) for k in range(len(a))]
        grids[name] = (lo, (hi - lo) / max(len(a) - 1, 1) if hi > lo else 1.0, np.zeros(len(a)))
    robust = F.lit(1.0)
    fits = {}
    for it in range(iterations + 1):
        # one row per curve and bin: a bin is so narrow that its rows share one distance to every anchor
        x, y = F.col("x"), F.col("y")
        sums = data.withColumn("_rw", robust).groupBy("curve", bounds.alias("b")).agg(
            *[F.sum(F.col("_rw") * v).alias(n) for n, v in (
                ("sw", F.lit(1.0)), ("swx", x), ("swy", y), ("swxx", x * x), ("swxy", x * y))]).where("sw > 0").toPandas()
        fits = {}
        for name, part in sums.groupby("curve"):
            values = part[["sw", "swx", "swy", "swxx", "swxy"]].to_numpy()
            centre = values[:, 1] / values[:, 0]
            for curve, anchor, at, width in anchor_rows:
                if curve == name:
                    near = np.maximum(1 - (np.abs(centre - at) / width) ** 3, 0) ** 3
                    if near.any():
                        fits[name, anchor] = _line(*(near @ values), at)
        for name, (lo, step, arr) in grids.items():
            vals = np.array([fits.get((name, k), np.nan) for k in range(len(arr))])
            if np.isnan(vals).all():
                vals = np.zeros(len(arr))
            else:
                idx = np.arange(len(vals))
                ok = ~np.isnan(vals)
                vals = np.interp(idx, idx[ok], vals[ok])
            grids[name] = (lo, step, vals)
        if it == iterations:
            break
        resid = F.abs(F.col("y") - _interp(F.col("curve"), F.col("x"), grids))
        med = {r["curve"]: float(r["m"] or 0.0) for r in data.select("curve", resid.alias("e"))
               .groupBy("curve").agg(F.percentile_approx("e", 0.5, 10000).alias("m")).collect()}
        # a curve already fitted to rounding error keeps unit weights: its residual scale carries no signal
        scale = F.lit(None).cast("double")
        for name, m in med.items():
            if m > 1e-10 * max(y_size.get(name, 0.0), 1e-300):
                scale = F.when(F.col("curve") == F.lit(name), F.lit(6.0 * m)).otherwise(scale)
        z = resid / scale
        robust = F.when(scale.isNull(), F.lit(1.0)).when(z < 1.0, F.pow(F.lit(1.0) - z * z, 2)).otherwise(F.lit(0.0))
    data.unpersist()
    out = []
    for name, (lo, step, vals) in grids.items():
        out += [(name, k, float(lo + k * step), float(v)) for k, v in enumerate(vals)]
    return spark.createDataFrame(out, "curve string, anchor int, x double, trend double")


_ANCHORS = 256  # local lines fitted at once


def _reaches(x: np.ndarray, n: np.ndarray, near: int) -> np.ndarray:
    """Distance from every ``x`` (sorted, distinct) to the ``near``-th nearest point, with ``n`` points at each."""
    out = np.empty(len(x))
    for start in range(0, len(x), _ANCHORS):
        far = np.abs(x - x[start:start + _ANCHORS, None])
        order = np.argsort(far, axis=1, kind="stable")
        last = (np.cumsum(n[order], axis=1) >= near).argmax(axis=1)
        own = np.arange(len(far))
        out[start:start + _ANCHORS] = far[own, order[own, last]]
    return out


def _local_lines(x: np.ndarray, reach: np.ndarray, weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Local line at every ``x`` from the weight and the weighted sum of ``y`` at each of them."""
    out = np.empty(len(x))
    for start in range(0, len(x), _ANCHORS):
        off, band = x - x[start:start + _ANCHORS, None], reach[start:start + _ANCHORS, None]
        near = np.abs(off) / np.where(band > 0, band, 1)
        near = np.maximum(1 - near * near * near, 0)
        share = np.where(off == 0, 1, near * near * near * (band > 0))
        s0, t0 = share @ weight, share @ total
        share *= off
        s1, t1 = share @ weight, share @ total
        s2 = share * off @ weight
        spread = s0 * s2 - s1 ** 2
        line = spread > 1e-12 * s0 * s2
        with np.errstate(invalid="ignore", divide="ignore"):
            out[start:start + _ANCHORS] = np.where(line, (s2 * t0 - s1 * t1) / np.where(line, spread, 1), t0 / s0)
    return out


def lowess_at_values(points: DataFrame, span: float = 2.0 / 3.0, passes: int = 3) -> DataFrame:
    """``x, n, mean, trend`` at every distinct ``x`` of ``x, y``: local lines, fitted there and not interpolated.

    For an ``x`` that takes few values, such as a date: a row per value reaches the
    driver, while points are only added up and ranked on the cluster.  Each of the
    ``passes`` after the first fit weighs points by their distance from the last
    trend, against six times the median distance.
    """
    points = saved(points.select(F.col("x").cast("double"), F.col("y").cast("double")).na.drop(), "smoothed-points")
    spark, weighed = points.sparkSession, points.withColumn("w", F.lit(1.0))
    first = reach = None
    for left in range(passes, -1, -1):
        sums = weighed.groupBy("x").agg(F.count("*").alias("n"), F.avg("y").alias("mean"), F.sum("w").alias("w"),
                                        F.sum(F.col("w") * F.col("y")).alias("wy")).toPandas().sort_values("x")
        x, n = sums["x"].to_numpy(), sums["n"].to_numpy()
        if first is None:
            first, reach = sums, _reaches(x, n, max(1, math.floor(span * n.sum() + 1e-9)))
        trend = _local_lines(x, reach, sums["w"].to_numpy(), sums["wy"].to_numpy())
        if not left or not len(x):
            break
        fits = spark.createDataFrame(list(zip(x.tolist(), trend.tolist(), strict=True)), "x double, trend double")
        away = saved(points.join(fits, "x").withColumn("away", F.abs(F.col("y") - F.col("trend"))), "smoothed-residuals")
        middle = exact_quantiles(away.select(F.lit(0).alias("all"), F.col("away").alias("value")), ["all"], [0.5], ["m"]).first()["m"]
        if middle <= 1e-12 * abs(sums["mean"]).max():  # the trend meets the points; their distances say nothing
            break
        share = F.col("away") / (6 * middle)
        weighed = away.withColumn("w", F.when(share < 1, (1 - share * share) ** 2).otherwise(0.0))
    return spark.createDataFrame([(float(a), int(b), float(c), float(d)) for a, b, c, d in
                                  zip(x, n, first["mean"], trend, strict=True)], "x double, n bigint, mean double, trend double")
