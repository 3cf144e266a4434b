"""Feature preparation and resampling: splits, folds, scaling, indicators, design.

Every split is a function of the data and a seed only, never of the
partitioning: positions come from the distributed ranking in
``courtside.operators.ordering`` and random choices from a seeded hash of the
row id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.ordering import with_row_number

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.DoubleType, T.FloatType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Long, integer or double columns in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in set(exclude)]


def column_roles(df: DataFrame, response: str, id_col: str | None, excluded=()) -> list[tuple[str, str]]:
    """(column, role) in table order: response, id, excluded, numeric or categorical."""
    out = []
    for f in df.schema.fields:
        if f.name == response:
            role = "response"
        elif f.name == id_col:
            role = "id"
        elif f.name in set(excluded):
            role = "excluded"
        elif isinstance(f.dataType, NUMERIC_TYPES):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "excluded"
        out.append((f.name, role))
    return out


def top_fraction_split(df: DataFrame, order_col: str, fraction: float = 0.3) -> DataFrame:
    """Add ``split``: the ceil(fraction n) rows highest in ``order_col`` are 'test'.

    Only ``order_col`` is ranked, to find the smallest test value; the rows are
    then compared with it.  ``order_col`` must be unique and not null.
    """
    n = df.count()
    n_test = math.ceil(fraction * n - 1e-9)
    lowest = values_at(df, order_col, [n - n_test]).get(n - n_test)
    return df.withColumn("split", F.when(F.col(order_col) >= F.lit(lowest), F.lit("test")).otherwise(F.lit("train")))


def values_at(df: DataFrame, col: str, positions: list[int]) -> dict:
    """Values of ``col`` at the given 0-based positions of its ascending order; positions past the end are absent."""
    ranked = with_row_number(df.select(col), [col], name="_pos", start=0)
    return {r["_pos"]: r[col] for r in ranked.where(F.col("_pos").isin([int(p) for p in positions])).collect()}


def seeded_split(df: DataFrame, id_col: str, seed: int = 0, fraction: float = 0.3) -> DataFrame:
    """(id, split) with exactly ceil(fraction n) test rows chosen by a seeded hash.

    The hash of (seed, id) orders the rows uniformly at random; the first
    ceil(fraction n) in that order are test.  Ties in the hash break on the id,
    so the split depends only on the seed and the ids.
    """
    n = df.count()
    n_test = math.ceil(fraction * n - 1e-9)
    keyed = df.select(id_col, F.xxhash64(F.lit(int(seed)), F.col(id_col)).alias("_h"))
    ranked = with_row_number(keyed, ["_h", id_col], name="_pos")
    return ranked.select(id_col, F.when(F.col("_pos") <= n_test, F.lit("test"))
                         .otherwise(F.lit("train")).alias("split"))


def fold_of_position(pos: Column, n: int, k: int) -> Column:
    """Fold (0..k-1) of a 0-based position: the first n mod k folds get one extra row."""
    q, r = divmod(int(n), int(k))
    big = r * (q + 1)
    if q == 0:
        return pos.cast("int")
    return F.when(pos < big, F.floor(pos / (q + 1))).otherwise(
        F.lit(r) + F.floor((pos - F.lit(big)) / q)).cast("int")


def kfold_assign(df: DataFrame, id_col: str, k: int = 5, shuffle: bool = False, seed: int = 0) -> DataFrame:
    """(id, fold): contiguous folds in id order, or seeded-hash order when shuffling."""
    n = df.count()
    order = [id_col] if not shuffle else ["_h", id_col]
    base = df.select(id_col)
    if shuffle:
        base = base.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(id_col)))
    ranked = with_row_number(base, order, name="_pos", start=0)
    return ranked.select(id_col, fold_of_position(F.col("_pos"), n, k).alias("fold"))


def group_tail_split(df: DataFrame, group_col: str, order_col: str, k: int = 4) -> DataFrame:
    """Add ``split``: per group the k rows highest in ``order_col`` are 'test'.

    ``row_number() <= k`` lets Spark cut each group to k rows inside every map
    task before the shuffle, so a group holding a third of the rows still
    moves only k rows per partition.  The chosen ids (k per group) are joined
    back without a hint; adaptive execution broadcasts them when small.
    """
    w = Window.partitionBy(group_col).orderBy(F.col(order_col).desc())
    test = (df.select(group_col, order_col).withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= k).select(order_col, F.lit(True).alias("_test")))
    return (df.join(test, order_col, "left")
              .withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")))
              .drop("_test"))


def scaling_stats(df: DataFrame, cols: list[str], where: Column | None = None) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (0 replaced by 1), over non-null values."""
    src = df if where is None else df.where(where)
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = src.agg(*aggs).first()
    out = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        s = 1.0 if s is None or s == 0 else float(s)
        out[c] = (float(m) if m is not None else 0.0, s)
    return out


def z_columns(stats: dict[str, tuple[float, float]]) -> dict[str, Column]:
    return {c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()}


def levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null values of a categorical column, sorted by code point."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def one_hot_columns(col: str, level_list: list[str], drop_first: bool = False) -> dict[str, Column]:
    """``<col>_<level>`` indicator (1.0 / 0.0; null value gives 0.0) per level."""
    use = level_list[1:] if drop_first else level_list
    return {f"{col}_{lv}": F.when(F.col(col).eqNullSafe(F.lit(lv)), F.lit(1.0)).otherwise(F.lit(0.0))
            for lv in use}
