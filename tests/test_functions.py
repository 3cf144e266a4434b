import math

import pytest
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.functions import stats as ST


def test_season_label(spark):
    df = spark.createDataFrame([(2023,), (1999,), (2009,)], "y int")
    got = [r[0] for r in df.select(C.season_label("y")).collect()]
    assert got == ["2023-24", "1999-00", "2009-10"]
    assert C.season_labels([2023, 1999]) == ["2023-24", "1999-00"]


def test_win_and_home_flags(spark):
    df = spark.createDataFrame([("W", "AAA vs. BBB"), ("L", "AAA @ BBB"), (None, "AAA vs BBB")], "wl string, m string")
    got = [tuple(r) for r in df.select(C.win_flag("wl"), C.home_flag("m")).collect()]
    assert got == [(1, 1), (0, 0), (0, 1)]


def test_overtime_rounds_half_to_even(spark):
    mins = [40.0, 48.0, 52.5, 52.6, 53.0, 57.5, 63.0]
    df = spark.createDataFrame([(m,) for m in mins], "m double")
    got = [r[0] for r in df.select(C.overtime_periods(C.rounded_minutes("m"))).collect()]
    assert got == [0, 0, 0, 1, 1, 2, 3]
    assert df.select(C.overtime_periods(F.lit(None).cast("int"))).first()[0] is None


def test_t_and_f_tails():
    assert ST.t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-9)
    assert ST.t_quantile(0.975, 10) == pytest.approx(2.228138851986, rel=1e-9)
    # F(1, d) tail equals the two-sided t tail of sqrt(f)
    assert ST.f_upper_tail(4.0, 1, 12) == pytest.approx(ST.t_two_sided_p(2.0, 12), rel=1e-9)


def test_normal_quantile_python_and_column_agree(spark):
    qs = [1e-12, 0.001, 0.02425, 0.3, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(q,) for q in qs], "q double")
    col = [r[0] for r in df.select(ST.normal_quantile_col(F.col("q"))).collect()]
    for q, c in zip(qs, col):
        assert c == pytest.approx(ST.normal_quantile(q), rel=1e-12, abs=1e-12)
    assert ST.normal_quantile(0.975) == pytest.approx(1.959963984540054, rel=1e-12)
    # the normal distribution function at the quantile gives back q
    for q in qs:
        z = ST.normal_quantile(q)
        assert 0.5 * math.erfc(-z / math.sqrt(2)) == pytest.approx(q, rel=1e-9)
