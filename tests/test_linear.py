"""Least squares, ridge and lasso from moments, against direct NumPy solutions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators import linear as LM


def frame(spark, X, y):
    cols = [f"x{i}" for i in range(X.shape[1])]
    rows = [tuple(map(float, r)) + (float(v),) for r, v in zip(X, y)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y double")
    return df, {c: F.col(c) for c in cols}


def test_ols_matches_numpy_and_leverage_sums_to_rank(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 3)) * [1.0, 1000.0, 0.01] + [5.0, -3000.0, 0.5]
    y = 2 + X @ [1.5, 0.002, -40.0] + rng.normal(size=200)
    df, x = frame(spark, X, y)
    fit = LM.fit_ols(LM.moments(df, x, F.col("y")))
    D = np.column_stack([np.ones(200), X])
    b = np.linalg.lstsq(D, y, rcond=None)[0]
    assert np.allclose(fit.coef, b, rtol=1e-9)
    G = np.linalg.inv(D.T @ D)
    e = y - D @ b
    s2 = e @ e / (200 - 4)
    assert np.allclose(fit.std_err(), np.sqrt(s2 * np.diag(G)), rtol=1e-8)
    h = np.array([r[0] for r in df.select(fit.leverage_col(x)).collect()])
    assert np.allclose(h, np.einsum("ij,jk,ik->i", D, G, D), atol=1e-12)
    assert h.sum() == pytest.approx(4.0, rel=1e-10)


def test_duplicate_predictor_gets_equal_minimum_norm_split(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=100)
    X = np.column_stack([a, a, rng.normal(size=100)])
    y = 1 + 3 * a + X[:, 2] + rng.normal(size=100) * 0.1
    df, x = frame(spark, X, y)
    fit = LM.fit_ols(LM.moments(df, x, F.col("y")))
    assert fit.rank == 3
    assert fit.coef[1] == pytest.approx(fit.coef[2], rel=1e-9)
    D = np.column_stack([np.ones(100), X])
    assert np.allclose(fit.coef, np.linalg.pinv(D) @ y, rtol=1e-8)
    assert np.allclose(np.diag(fit.gram_pinv), np.diag(np.linalg.pinv(D.T @ D)), rtol=1e-6)


def test_cubic_in_a_binary_column_has_three_equal_terms(spark):
    z = np.array([0.0, 1.0] * 30)
    X = np.column_stack([z, z ** 2, z ** 3])
    y = 2 + 3 * z + np.linspace(0, 1, 60)
    df, x = frame(spark, X, y)
    fit = LM.fit_ols(LM.moments(df, x, F.col("y")))
    assert fit.rank == 2
    assert fit.coef[1] == pytest.approx(fit.coef[2]) and fit.coef[2] == pytest.approx(fit.coef[3])


def test_fold_moments_merge_to_the_whole(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(90, 2))
    y = X @ [1.0, -2.0] + rng.normal(size=90)
    df, x = frame(spark, X, y)
    df = df.withColumn("fold", (F.monotonically_increasing_id() % 3).cast("int"))
    parts = LM.moments(df, x, F.col("y"), group_cols=["fold"])
    whole = LM.moments(df, x, F.col("y"))
    merged = LM.merge_all(parts.values())
    assert merged.n == whole.n
    assert np.allclose(merged.cross, whole.cross, rtol=1e-10)
    b = LM.fit_ols(whole).coef
    resid = y - (b[0] + X @ b[1:])
    assert whole.sse(b[0], b[1:]) == pytest.approx(resid @ resid, rel=1e-9)


def test_ridge_closed_form_and_lasso_optimality(spark):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(150, 4))
    y = 1 + X @ [2.0, 0.0, -1.0, 0.3] + rng.normal(size=150)
    df, x = frame(spark, X, y)
    mom = LM.moments(df, x, F.col("y"))
    Xc, yc = X - X.mean(0), y - y.mean()
    alpha = 5.0
    beta = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(4), Xc.T @ yc)
    assert np.allclose(LM.fit_ridge(mom, alpha)[1:], beta, rtol=1e-10)
    lam = 0.4
    coef = LM.fit_lasso(mom, lam)
    b = coef[1:]
    grad = Xc.T @ (yc - Xc @ b) / 150
    for j in range(4):
        if b[j] == 0.0:
            assert abs(grad[j]) <= lam + 1e-8
        else:
            assert grad[j] == pytest.approx(lam * np.sign(b[j]), abs=1e-8)
    assert (b == 0.0).any()


def test_cubic_in_a_large_column_stays_accurate(spark):
    rng = np.random.default_rng(14)
    x = rng.uniform(3000, 60000, 400)
    y = 2000 + 0.01 * x + rng.normal(0, 3000, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    powers = {"x": F.col("x"), "x^2": F.pow(F.col("x"), 2.0), "x^3": F.pow(F.col("x"), 3.0)}
    fit = LM.fit_ols(LM.moments(df, powers, F.col("y")))
    P = np.column_stack([x, x ** 2, x ** 3])
    mu, sd = P.mean(0), P.std(0)
    Z = np.column_stack([np.ones_like(x), (P - mu) / sd])
    g = np.linalg.lstsq(Z, y, rcond=None)[0]
    beta = g[1:] / sd
    b = np.concatenate([[g[0] - mu @ beta], beta])
    assert np.allclose(fit.coef, b, rtol=1e-9)
    assert 0.0 <= fit.r2 <= 1.0


def test_simple_screen_handles_a_constant_column_and_nulls(spark):
    from courtside.plans import colleges as CO
    rows = spark.createDataFrame([(1, 10, 5.0, 1.0), (2, 20, 5.0, 2.0), (3, 30, 5.0, None), (4, 41, 5.0, 4.0)],
                                 "COLLEGE_ID long, Apps long, flat double, v double")
    fits = CO._simple_fits(rows, ["flat", "v"])
    assert fits["flat"] == (pytest.approx(25.25), None, 0.0, 4)
    b0, b1, r2, n = fits["v"]
    x, y = np.array([1.0, 2.0, 4.0]), np.array([10.0, 20.0, 41.0])
    slope, icpt = np.polyfit(x, y, 1)
    assert n == 3 and b1 == pytest.approx(slope) and b0 == pytest.approx(icpt)
    assert r2 == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2)
