"""The college design matrix and penalised fits against a pandas/NumPy rebuild of the same rows."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from courtside.plans import colleges as CO

NUMERIC = ["Accept", "Enroll", "Top10perc", "Top25perc", "F_Undergrad", "P_Undergrad", "Outstate", "Room_Board",
           "Books", "Personal", "PhD", "Terminal", "S_F_Ratio", "perc_alumni", "Expend", "Grad_Rate"]


def rebuilt(folder):
    df = pd.read_parquet(os.path.join(folder, "colleges.parquet")).drop_duplicates("COLLEGE_ID")
    df = df.dropna(subset=["Apps", "Private", *NUMERIC]).sort_values("COLLEGE_ID")
    n_test = math.ceil(0.3 * len(df) - 1e-9)
    df["split"] = np.where(np.arange(len(df)) >= len(df) - n_test, "test", "train")
    train = df[df.split == "train"]
    z = (df[NUMERIC] - train[NUMERIC].mean()) / train[NUMERIC].std(ddof=0).replace(0, 1)
    X = np.column_stack([np.ones(len(df)), z.to_numpy(), (df.Private == "Yes").to_numpy(float)])
    return df, X


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_design_matrix_matches_rebuild(spark, request, which):
    folder = request.getfixturevalue(which)
    df, X = rebuilt(folder)
    got = CO.design_matrix(spark, folder).toPandas().set_index("COLLEGE_ID").loc[df.COLLEGE_ID]
    assert (got.split.to_numpy() == df.split.to_numpy()).all()
    assert np.allclose(np.stack(got.features.to_numpy()), X, rtol=1e-9, atol=1e-12)


def test_ridge_and_lasso_fits_match_their_objectives(spark, sf0001):
    df, X = rebuilt(sf0001)
    tr = (df.split == "train").to_numpy()
    Xt, y = X[tr, 1:], df.Apps.to_numpy(float)[tr]
    Xc, yc = Xt - Xt.mean(0), y - y.mean()
    alpha = 1.0
    beta = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(Xc.shape[1]), Xc.T @ yc)
    ridge = CO.ridge_fit(spark, sf0001, alpha).toPandas()
    assert list(ridge.term) == ["const", *NUMERIC, "Private_Yes"]
    assert np.allclose(ridge.coef.to_numpy()[1:], beta, rtol=1e-7, atol=1e-6)
    lasso = CO.lasso_fit(spark, sf0001, 50.0).toPandas().coef.to_numpy()
    b = lasso[1:]
    grad = Xc.T @ (yc - Xc @ b) / len(y)
    scale = np.abs(lasso).max()
    for j in range(len(b)):
        if b[j] == 0.0:
            assert abs(grad[j]) <= 50.0 * (1 + 1e-4)
        else:
            assert grad[j] == pytest.approx(50.0 * np.sign(b[j]), abs=1e-4 * scale)
    assert lasso[0] == pytest.approx(y.mean() - Xt.mean(0) @ b, rel=1e-9)


def _folds(n, k=5):
    q, r = divmod(n, k)
    sizes = [q + 1] * r + [q] * (k - r)
    return np.repeat(np.arange(k), sizes)


def _ols(X, y):
    D = np.column_stack([np.ones(len(y)), X])
    return np.linalg.lstsq(D, y, rcond=None)[0]


def _r2(X, y, b):
    e = y - (b[0] + X @ b[1:])
    return 1 - (e @ e) / ((y - y.mean()) @ (y - y.mean()))


def test_forward_selection_and_ridge_cv_match_brute_force(spark, sf0001):
    df, X = rebuilt(sf0001)
    names = [*NUMERIC, "Private_Yes"]
    tr = (df.split == "train").to_numpy()
    Xt, yt = X[tr, 1:], df.Apps.to_numpy(float)[tr]
    Xs, ys = X[~tr, 1:], df.Apps.to_numpy(float)[~tr]
    fold = _folds(len(yt))
    chosen, path = [], []
    for _ in range(len(names) - 1):
        best = None
        for j in range(len(names)):
            if j in chosen:
                continue
            idx = chosen + [j]
            cv = np.mean([_r2(Xt[fold == f][:, idx], yt[fold == f], _ols(Xt[fold != f][:, idx], yt[fold != f]))
                          for f in range(5)])
            if best is None or cv > best[1] + 1e-12:
                best = (j, cv)
        chosen.append(best[0])
        path.append((names[best[0]], best[1], _r2(Xs[:, chosen], ys, _ols(Xt[:, chosen], yt))))
    got = CO.forward_selection(spark, sf0001).orderBy("size").toPandas()
    assert list(got.added_term) == [p[0] for p in path]
    assert np.allclose(got.cv_r2, [p[1] for p in path], rtol=1e-8)
    assert np.allclose(got.test_r2, [p[2] for p in path], rtol=1e-8)
    cv = CO.ridge_lasso_cv(spark, sf0001).where("model = 'ridge'").toPandas().set_index("alpha")
    for alpha in (0.005, 1.355, 10.0, 990.0):
        errs = []
        for f in range(5):
            a, b = Xt[fold != f], yt[fold != f]
            ac, bc = a - a.mean(0), b - b.mean()
            beta = np.linalg.solve(ac.T @ ac + alpha * np.eye(a.shape[1]), ac.T @ bc)
            e = yt[fold == f] - (b.mean() - a.mean(0) @ beta + Xt[fold == f] @ beta)
            errs.append(e @ e / len(e))
        assert cv.loc[alpha, "mean_mse"] == pytest.approx(np.mean(errs), rel=1e-8)
