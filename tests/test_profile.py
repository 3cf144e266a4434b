"""Exact quantiles, histograms and correlations against NumPy on made-up columns with nulls."""

import numpy as np
import pytest

from courtside.operators import profile as PR


def test_describe_quartiles_match_numpy(spark):
    rng = np.random.default_rng(9)
    a = rng.integers(0, 50, 501).astype(float)
    b = rng.normal(size=501)
    rows = [(float(x), None if i % 7 == 0 else float(y)) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r.column_name: r for r in PR.describe(df, ["a", "b"]).collect()}
    bb = np.array([r[1] for r in rows if r[1] is not None])
    for name, v in (("a", a), ("b", bb)):
        q = np.quantile(v, [0.25, 0.5, 0.75])
        assert [got[name].q25, got[name].q50, got[name].q75] == pytest.approx(list(q), rel=1e-12)
        assert got[name].std == pytest.approx(v.std(ddof=1), rel=1e-9)
        assert got[name]["count"] == len(v)
    approx = {r.column_name: r for r in PR.describe(df, ["b"], approx=True).collect()}
    rank = np.searchsorted(np.sort(bb), approx["b"].q50)
    assert abs(rank - 0.5 * (len(bb) - 1)) <= 0.01 * len(bb) + 1


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [0, 1, 2, 3, 4, 5, 10, None]], "x double")
    h = PR.histogram(df, "x", 5).collect()
    assert [r.rows for r in h] == [2, 2, 2, 0, 1]
    assert h[-1].bin_upper == 10.0
    c = PR.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 4).collect()
    assert sum(r.rows for r in c) == 2 and c[0].bin_lower == 2.5


def test_pearson_pairs_use_complete_pairs_and_null_for_constants(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (4.0, 8.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.corr, r.pairs) for r in PR.pearson_pairs(df, ["a", "b", "c"]).collect()}
    exp = np.corrcoef([1.0, 3.0, 4.0], [2.0, 7.0, 8.0])[0, 1]
    assert got[("a", "b")][0] == pytest.approx(exp) and got[("a", "b")][1] == 3
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "c")][0] is None and got[("a", "a")][0] == 1.0


def test_parameters_of_the_profiling_jobs(spark, sf0001):
    from courtside.plans import colleges as CO
    from courtside.plans import profiling as P
    assert CO.one_hot(spark, sf0001, drop_first=True).columns == ["COLLEGE_ID", "Private_Yes"]
    roles = dict((r.column_name, r.role) for r in P.column_roles(spark, sf0001, table="applicants").collect())
    assert roles == {"APP_ID": "id", "GPA": "numeric", "GMAT": "numeric", "De": "excluded", "Group": "response"}
    h = P.histogram(spark, sf0001, column="Accept", bins=7).collect()
    assert [r.bin for r in h] == list(range(1, 8))
    import pandas as pd
    acc = pd.read_parquet(f"{sf0001}/colleges.parquet").Accept.dropna()
    assert sum(r.rows for r in h) == len(acc)
    assert h[0].bin_lower == acc.min() and h[-1].bin_upper == pytest.approx(acc.max())


def test_approx_describe_agrees_with_describe_except_quartiles(spark, sf0001):
    import pandas as pd
    from courtside.plans import profiling as P
    exact = P.describe(spark, sf0001).toPandas().set_index("column_name")
    approx = P.approx_describe(spark, sf0001).toPandas().set_index("column_name")
    assert list(exact.index) == list(approx.index)
    for c in ("count", "mean", "std", "min", "max"):
        assert np.allclose(exact[c].astype(float), approx[c].astype(float), rtol=1e-9, equal_nan=True)
    raw = pd.read_parquet(f"{sf0001}/colleges.parquet")
    for col in approx.index:
        values = set(raw[col].dropna().astype(float))
        assert {approx.loc[col, q] for q in ("q25", "q50", "q75")} <= values
