"""Distributed positions and running sums against pandas."""

import numpy as np

from courtside.operators.ordering import with_row_number, with_running_sum


def test_row_number_within_groups_matches_pandas(spark):
    rng = np.random.default_rng(5)
    # one hot group with most rows, as skewed inputs have
    g = np.where(rng.random(3000) < 0.6, 0, rng.integers(1, 6, 3000))
    v = rng.permutation(3000)
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(g, v)], "g int, v int")
    out = with_row_number(df, ["v"], group_cols=["g"], name="pos", num_partitions=7).toPandas()
    exp = out.sort_values(["g", "v"]).groupby("g").cumcount() + 1
    assert (out.sort_values(["g", "v"])["pos"].to_numpy() == exp.to_numpy()).all()


def test_running_sum_matches_cumsum(spark):
    rng = np.random.default_rng(6)
    v = rng.permutation(1000)
    w = rng.integers(0, 10, 1000)
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(v, w)], "v int, w int")
    out = with_running_sum(df, ["w"], ["v"], num_partitions=5).toPandas().sort_values("v")
    assert (out["cum_w"].to_numpy() == np.cumsum(out["w"].to_numpy())).all()
    assert (out["row_number"].to_numpy() == np.arange(1, 1001)).all()


def wide(spark, rows, parts=11):
    """Unordered rows with columns that the positions do not need."""
    from pyspark.sql import functions as F
    mixed = F.xxhash64("id")
    return spark.range(0, rows, 1, parts).select(
        mixed.alias("key"), F.pmod(mixed, F.lit(1000)).alias("value"), (F.col("id") % 3).alias("g"),
        F.concat(F.lit("text"), F.col("id").cast("string")).alias("extra"), F.md5(F.col("id").cast("string")).alias("more"))


def test_positions_of_whole_rows_are_exact_over_many_ranges(spark):
    rows = with_row_number(wide(spark, 300_000), ["key"], name="pos", num_partitions=13).toPandas()
    rows = rows.sort_values("key")
    assert (rows["pos"].to_numpy() == np.arange(1, 300_001)).all()
    assert rows["extra"].nunique() == 300_000


def test_running_sums_of_whole_rows_are_exact_over_many_ranges(spark):
    rows = with_running_sum(wide(spark, 250_000), ["value"], ["key"], group_cols=["g"], num_partitions=12).toPandas()
    rows = rows.sort_values(["g", "key"])
    assert (rows["cum_value"] == rows.groupby("g")["value"].cumsum()).all()
    assert (rows["row_number"] == rows.groupby("g").cumcount() + 1).all()


def test_splits_and_folds_of_two_million_rows(spark):
    from courtside.operators import features as FE
    rows = wide(spark, 2_000_001)
    split = FE.top_fraction_split(rows, "key", 0.3).groupBy("split").agg({"key": "min", "extra": "count"}).collect()
    split = {r["split"]: r for r in split}
    assert split["test"]["count(extra)"] == 600_001
    assert split["train"]["count(extra)"] == 1_400_000
    assert split["test"]["min(key)"] > split["train"]["min(key)"]
    sizes = [r["count"] for r in FE.kfold_assign(rows, "key", 5).groupBy("fold").count().collect()]
    assert sorted(sizes) == [400_000] * 4 + [400_001]
