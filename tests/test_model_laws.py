"""Model statistics against direct formulas, and the laws of splits, folds and the k-error curve."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.functions import stats as ST
from courtside.operators import features as FE
from courtside.operators import linear as LM


def test_fit_statistics_follow_their_formulas(spark):
    rng = np.random.default_rng(11)
    X = rng.normal(size=(120, 2)) * [3.0, 50.0]
    y = 4 + X @ [0.5, 0.02] + rng.normal(size=120)
    rows = [(float(a), float(b), float(c)) for (a, b), c in zip(X, y)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    mom = LM.moments(df, {"a": F.col("a"), "b": F.col("b")}, F.col("y"))
    fit = LM.fit_ols(mom)
    st = LM.fit_stats(mom, fit)
    D = np.column_stack([np.ones(120), X])
    e = y - D @ np.linalg.lstsq(D, y, rcond=None)[0]
    rss, tss, n, m = e @ e, ((y - y.mean()) ** 2).sum(), 120, 3
    ll = -(n / 2) * (math.log(2 * math.pi) + math.log(rss / n) + 1)
    assert st["log_lik"] == pytest.approx(ll, rel=1e-10)
    assert st["aic"] == pytest.approx(2 * m - 2 * ll, rel=1e-10)
    assert st["bic"] == pytest.approx(m * math.log(n) - 2 * ll, rel=1e-10)
    r2 = 1 - rss / tss
    assert st["adj_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - m), rel=1e-10)
    f = ((tss - rss) / (m - 1)) / (rss / (n - m))
    assert st["f_stat"] == pytest.approx(f, rel=1e-9)
    ev = np.linalg.eigvalsh(D.T @ D)
    assert st["cond_no"] == pytest.approx(math.sqrt(ev.max() / ev.min()), rel=1e-6)
    # the t quantile used for intervals gives back its probability
    q = ST.t_quantile(0.975, n - m)
    assert ST.t_cdf(q, n - m) == pytest.approx(0.975, abs=1e-12)


def test_split_and_fold_laws_hold_under_repartitioning(spark):
    ids = spark.range(1, 1001).withColumnRenamed("id", "APP_ID")
    a = {r.APP_ID: r.split for r in FE.seeded_split(ids.repartition(3), "APP_ID", 7, 0.3).collect()}
    b = {r.APP_ID: r.split for r in FE.seeded_split(ids.repartition(11).orderBy(F.rand(1)), "APP_ID", 7, 0.3).collect()}
    assert a == b and sum(v == "test" for v in a.values()) == 300
    c = {r.APP_ID: r.split for r in FE.seeded_split(ids, "APP_ID", 8, 0.3).collect()}
    assert c != a
    folds = FE.kfold_assign(spark.range(1, 103).withColumnRenamed("id", "k"), "k", 5, shuffle=True, seed=3)
    sizes = sorted(r["count"] for r in folds.groupBy("fold").count().collect())
    assert sizes == [20, 20, 20, 21, 21]


def test_vif_and_influence_rules_follow_their_definitions(spark, sf0001):
    import pandas as pd
    from courtside.plans import colleges as CO
    preds = CO.DEFAULT_PREDICTORS
    df = pd.read_parquet(f"{sf0001}/colleges.parquet").drop_duplicates("COLLEGE_ID").dropna(subset=["Apps", *preds])
    X = df[preds].to_numpy(float)
    D = np.column_stack([np.ones(len(df)), X])
    G = np.linalg.inv(D.T @ D)
    got = {r.term: r.vif for r in CO.vif(spark, sf0001).collect()}
    assert got["const"] == pytest.approx(round(len(df) * G[0, 0], 2), abs=0.005)
    for j, p in enumerate(preds):
        others = np.column_stack([np.ones(len(df)), np.delete(X, j, axis=1)])
        resid = X[:, j] - others @ np.linalg.lstsq(others, X[:, j], rcond=None)[0]
        r2 = 1 - resid @ resid / ((X[:, j] - X[:, j].mean()) @ (X[:, j] - X[:, j].mean()))
        assert got[p] == pytest.approx(round(1 / (1 - r2), 2), abs=0.0051)
    cooks = {r.COLLEGE_ID: r.cooks_d for r in CO.cooks_distance(spark, sf0001).collect()}
    n, p = len(df), len(preds) + 1
    for rule, cut in (("convention", 4 / n), ("dof", 4 / (n - p))):
        flagged = {r.COLLEGE_ID: r.threshold for r in CO.influential_points(spark, sf0001, rule=rule).collect()}
        assert set(flagged) == {i for i, c in cooks.items() if c is not None and c > cut}
        assert all(t == pytest.approx(cut) for t in flagged.values())
    with pytest.raises(ValueError):
        CO.influential_points(spark, sf0001, rule="nope")


def test_decision_regions_grid_and_predictions(spark, sf0001):
    import pandas as pd
    from courtside.plans import admissions as AD
    raw = pd.read_parquet(f"{sf0001}/applicants.parquet").drop_duplicates("APP_ID").dropna(subset=["GPA", "GMAT"])
    raw["test"] = raw.groupby("Group")["APP_ID"].rank(ascending=False) <= 4
    tr = raw[~raw.test]
    x, lab = tr[["GPA", "GMAT"]].to_numpy(float), tr.Group.to_numpy()
    cls = np.sort(np.unique(lab))
    mus = np.array([x[lab == c].mean(0) for c in cls])
    pri = np.array([(lab == c).mean() for c in cls])
    S = sum((x[lab == c] - mus[i]).T @ (x[lab == c] - mus[i]) for i, c in enumerate(cls)) / (len(lab) - len(cls))
    Si = np.linalg.inv(S)
    got = AD.decision_regions(spark, sf0001, "lda", resolution=20, pad=1.0).toPandas()
    assert len(got) == 400
    assert got.gpa.min() == pytest.approx(x[:, 0].min() - 1.0) and got.gpa.max() == pytest.approx(x[:, 0].max() + 1.0)
    assert got.gmat.min() == pytest.approx(x[:, 1].min() - 1.0) and got.gmat.max() == pytest.approx(x[:, 1].max() + 1.0)
    g = got[["gpa", "gmat"]].to_numpy()
    sc = g @ Si @ mus.T - 0.5 * np.einsum("ij,jk,ik->i", mus, Si, mus) + np.log(pri)
    assert (got.prediction.to_numpy() == cls[np.argmax(sc, 1)]).all()


def test_residual_tests_follow_their_formulas(spark, sf0001):
    import pandas as pd
    from courtside.plans import colleges as CO
    preds = CO.DEFAULT_PREDICTORS
    df = pd.read_parquet(f"{sf0001}/colleges.parquet").drop_duplicates("COLLEGE_ID").dropna(subset=["Apps", *preds])
    df = df.sort_values("COLLEGE_ID")
    D = np.column_stack([np.ones(len(df)), df[preds].to_numpy(float)])
    y = df.Apps.to_numpy(float)
    e = y - D @ np.linalg.lstsq(D, y, rcond=None)[0]
    c = e - e.mean()
    m2, m3, m4 = (c ** 2).mean(), (c ** 3).mean(), (c ** 4).mean()
    got = CO.residual_tests(spark, sf0001).first()
    assert got.skew == pytest.approx(m3 / m2 ** 1.5, rel=1e-6)
    assert got.kurtosis == pytest.approx(m4 / m2 ** 2, rel=1e-6)
    n = len(e)
    assert got.jarque_bera == pytest.approx(n / 6 * (got.skew ** 2 + (got.kurtosis - 3) ** 2 / 4), rel=1e-12)
    assert got.durbin_watson == pytest.approx(np.sum(np.diff(e) ** 2) / (e @ e), rel=1e-8)
