"""Table profiling: column profile, summary statistics, quantiles, histograms,
box-plot numbers and correlations.

Exact quantiles do not use Spark's ``percentile`` aggregate, whose buffer
holds every distinct value of a group in one task.  Values are ranked with
the range-partitioned row number instead, the few order statistics each
quantile needs are picked out by position, and linear interpolation between
them happens on those few rows.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.ordering import with_running_sum


def column_profile(df: DataFrame, threads: int = 8) -> DataFrame:
    """(column_name, data_type, ordinal, nulls, distinct_values) in column order.

    Null counts come from one aggregate.  Exact distinct counts run as one
    two-phase aggregate per column, each reading only its column, submitted
    concurrently; a single aggregate with a distinct count per column would
    instead expand every row once per column.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    row = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)]).first()

    def distinct(i: int) -> int:
        c = F.col(f"`{fields[i].name}`")
        return int(df.select(c).agg(F.count_distinct(c)).first()[0])

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(fields)))) as pool:
        counts = list(pool.map(distinct, range(len(fields))))
    rows = [(f.name, f.dataType.simpleString(), i + 1, int(row[f"n{i}"]), counts[i]) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "column_name string, data_type string, ordinal int, nulls bigint, "
                                       "distinct_values bigint")


def _long(df: DataFrame, cols: list[str], group: str | None = None) -> DataFrame:
    """(column_name, [group,] value) over non-null values of the chosen columns."""
    keep = [group] if group else []
    return (df.select(*keep, *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
              .unpivot(keep, cols, "column_name", "value").where(F.col("value").isNotNull()))


def exact_quantiles(long: DataFrame, key_cols: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """One row per key: ``names[i]`` is the interpolated quantile at position p(n - 1) of the sorted values.

    ``long`` has the key columns and ``value``.  Rows are counted per distinct
    value first, so a value that very many rows share is one row from then on.
    Running sums of these counts tell which value stands at a position; the two
    around every quantile are kept, and a grouped aggregate interpolates.
    """
    counts = long.groupBy(*key_cols, "value").agg(F.count(F.lit(1)).alias("_rows"))
    running = with_running_sum(counts, ["_rows"], ["value"], group_cols=key_cols)
    totals = running.groupBy(*key_cols).agg(F.sum("_rows").alias("_n"))
    j = running.join(totals, key_cols)
    n1 = F.col("_n") - F.lit(1)

    def holds(position: Column) -> Column:
        return (F.col("cum__rows") > position) & (F.col("cum__rows") - F.col("_rows") <= position)

    aggs, keep = [], F.lit(False)
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * n1
        lo = F.floor(pos)
        hi = F.least(lo + F.lit(1), n1)
        keep = keep | holds(lo) | holds(hi)
        aggs += [F.max(F.when(holds(lo), F.col("value"))).alias(f"_lo{i}"),
                 F.max(F.when(holds(hi), F.col("value"))).alias(f"_hi{i}"),
                 F.first(pos - lo).alias(f"_f{i}")]
    picked = j.where(keep).groupBy(*key_cols).agg(*aggs)
    return picked.select(*key_cols, *[
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(names[i])
        for i in range(len(probs))])


def describe(df: DataFrame, cols: list[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column (nulls ignored).

    ``approx`` uses Spark's quantile sketch (rank error at most 1/accuracy of
    the count) instead of the exact distributed ranking.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        if approx:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    if approx:
        qs = {c: row[f"q{i}"] for i, c in enumerate(cols)}
    else:
        got = exact_quantiles(_long(df, cols), ["column_name"], [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
        # one row per numeric column: bounded by the schema
        qs = {r["column_name"]: [r["q25"], r["q50"], r["q75"]] for r in got.collect()}
    out = []
    for i, c in enumerate(cols):
        n = int(row[f"n{i}"])
        std = row[f"s{i}"] if n >= 2 else None
        q = qs.get(c) or [None, None, None]
        out.append((c, n, row[f"m{i}"], None if std is None or (isinstance(std, float) and math.isnan(std)) else std,
                    row[f"lo{i}"], *[None if v is None else float(v) for v in q], row[f"hi{i}"]))
    return spark.createDataFrame(out, "column_name string, count bigint, mean double, std double, min double, "
                                      "q25 double, q50 double, q75 double, max double")


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max] (last bin closed), every bin present."""
    spark = df.sparkSession
    x = F.col(f"`{col}`").cast("double")
    r = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if r["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("bin_lower"),
                           F.lit(None).cast("double").alias("bin_upper"), F.lit(0).cast("bigint").alias("rows"))
    lo, hi = float(r["lo"]), float(r["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins

    def lower(b: Column) -> Column:
        return F.lit(lo) + (b - F.lit(1)).cast("double") * F.lit(w)

    guess = F.floor((x - F.lit(lo)) / F.lit(w)).cast("int") + F.lit(1)
    # correct the floor for rounding at bin edges, then close the last bin
    fixed = F.when(x < lower(guess), guess - 1).when(x >= lower(guess + 1), guess + 1).otherwise(guess)
    b = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    return (grid.join(counts, "bin", "left")
                .select("bin", lower(F.col("bin")).alias("bin_lower"), lower(F.col("bin") + 1).alias("bin_upper"),
                        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
                .orderBy("bin"))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """n, quartiles, IQR, whiskers (farthest values within 1.5 IQR) and outlier count per group."""
    v = F.col(f"`{value}`").cast("double")
    base = df.select(F.col(f"`{group}`").alias("_g"), v.alias("value")).where(
        F.col("_g").isNotNull() & F.col("value").isNotNull())
    fences = exact_quantiles(base, ["_g"], [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = fences.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_f = F.col("q3") + F.lit(1.5) * F.col("iqr")
    # one fence row per group; the join is left to adaptive execution, which broadcasts it when small
    j = base.join(fences, "_g")
    agg = j.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.first("iqr").alias("iqr"),
        F.min(F.when(F.col("value") >= lo_f, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_f, F.col("value"))).alias("upper_whisker"))
    out_cnt = j.join(agg.select("_g", "lower_whisker", "upper_whisker"), "_g").groupBy("_g").agg(
        F.count_if((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker")))
        .alias("outliers"))
    return (agg.join(out_cnt, "_g")
               .select(F.col("_g").alias(group), "n", "q1", "median", "q3", "iqr", "lower_whisker",
                       "upper_whisker", "outliers"))


def pearson_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Correlation and complete-pair count for every ordered column pair.

    Each pair uses only rows where both values are present, with deviations
    taken over those same rows.  A constant column or fewer than two pairs
    gives null.  One pass: every task turns its rows into a presence mask M
    and values Z (shifted by the column means, zero where missing) and emits
    the matrix products M'M, Z'M, (Z*Z)'M and Z'Z -- the pairwise-complete
    counts and sums -- which add up across tasks.
    """
    spark = df.sparkSession
    x = [F.col(f"`{c}`").cast("double") for c in cols]
    means = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)]).first()
    shift = np.array([float(means[f"m{i}"]) if means[f"m{i}"] is not None else 0.0 for i in range(len(cols))])
    k = len(cols)
    src = df.select(*[c.alias(f"_v{i}") for i, c in enumerate(x)])

    def run(batches):
        import pandas as pd
        acc = np.zeros((4, k, k))
        for pdf in batches:
            v = pdf[[f"_v{i}" for i in range(k)]].to_numpy(dtype=float)
            m = ~np.isnan(v)
            z = np.where(m, v - shift, 0.0)
            mf = m.astype(float)
            acc += np.stack([mf.T @ mf, z.T @ mf, (z * z).T @ mf, z.T @ z])
        yield pd.DataFrame({"place": np.arange(acc.size), "value": acc.ravel()})

    # added up by place: the driver gets four numbers per pair of columns, whatever the number of tasks
    sums = src.mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    tot = np.zeros(4 * k * k)
    tot[sums["place"]] = sums["value"]
    n, s_a, s_aa, s_ab = tot.reshape(4, k, k)
    out = []
    for i in range(k):
        for j in range(k):
            nij = n[i, j]
            r = None
            if nij >= 2:
                cov = nij * s_ab[i, j] - s_a[i, j] * s_a[j, i]
                va = nij * s_aa[i, j] - s_a[i, j] ** 2
                vb = nij * s_aa[j, i] - s_a[j, i] ** 2
                scale_a = nij * s_aa[i, j] + s_a[i, j] ** 2
                scale_b = nij * s_aa[j, i] + s_a[j, i] ** 2
                if va > 1e-12 * max(scale_a, 1e-300) and vb > 1e-12 * max(scale_b, 1e-300):
                    r = 1.0 if i == j else float(max(-1.0, min(1.0, cov / np.sqrt(va * vb))))
            out.append((cols[i], cols[j], r, int(round(nij))))
    return spark.createDataFrame(out, "col_a string, col_b string, corr double, pairs bigint")
