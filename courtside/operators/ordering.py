"""Exact positions and running totals in a global order, computed distributedly.

A ``row_number()`` window without a partition (or partitioned by a group that
can hold a third of the rows) runs in one task.  These helpers range-partition
the rows on (group, order), number the rows inside each range partition, and
add the sizes of the earlier partitions of the same group.  Only a table of
(partition, group) sizes -- bounded by partitions times groups -- is combined
across tasks.

The numbered partitions are written before their sizes are taken.  Range
boundaries come from a sample, so a second evaluation with other columns could
draw them elsewhere and the sizes would not fit the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import saved


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, group_cols, order_cols, num_partitions) -> DataFrame:
    n = _partitions(df, num_partitions)
    keys = [_as_col(c) for c in group_cols] + [_as_col(c) for c in order_cols]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id().cast("long")
    return saved(ranged.withColumn("_pid", pid)
                 .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33)), "ranges")


def _offsets(ranged: DataFrame, group_cols, value_cols=()) -> DataFrame:
    g = list(group_cols)
    sizes = ranged.groupBy("_pid", *g).agg(
        F.min("_local").alias("_first"), F.count("*").alias("_size"),
        *[F.sum(v).alias(f"_tot_{i}") for i, v in enumerate(value_cols)])
    w = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    out = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(w), F.lit(0)))
    for i, _ in enumerate(value_cols):
        out = out.withColumn(f"_cum_{i}", F.coalesce(F.sum(f"_tot_{i}").over(w), F.lit(0)))
    return out


def _join_offsets(ranged: DataFrame, offsets: DataFrame, group_cols) -> DataFrame:
    cond = [ranged["_pid"] == offsets["_pid"]] + [ranged[g].eqNullSafe(offsets[g]) for g in group_cols]
    keep = [c for c in offsets.columns if c not in ("_pid", *group_cols)]
    return ranged.join(offsets, cond, "inner").select(ranged["*"], *[offsets[c] for c in keep])


def with_row_number(df: DataFrame, order_cols, group_cols=(), name: str = "row_number",
                    start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add the exact position (``start``-based) of each row in ``order_cols`` within its group.

    Rows tied on the order columns get distinct, arbitrary consecutive positions.
    """
    group_cols = list(group_cols)
    ranged = _ranged(df, group_cols, order_cols, num_partitions)
    offsets = _offsets(ranged, group_cols)
    joined = _join_offsets(ranged, offsets, group_cols)
    pos = F.col("_before") + (F.col("_local") - F.col("_first")) + F.lit(start)
    return joined.withColumn(name, pos.cast("long")).drop("_pid", "_local", "_first", "_size", "_before")


def with_running_sum(df: DataFrame, value_cols, order_cols, group_cols=(), prefix: str = "cum_",
                     num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` along ``order_cols`` within each group.

    Also adds ``row_number``.  Rows tied on the order columns are summed in an
    arbitrary order; aggregate by the order key first when ties must share a value.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    ranged = _ranged(df, group_cols, order_cols, num_partitions)
    offsets = _offsets(ranged, group_cols, value_cols)
    joined = _join_offsets(ranged, offsets, group_cols)
    w = (Window.partitionBy("_pid", *group_cols).orderBy("_local")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.withColumn("row_number",
                            (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("long"))
    for i, v in enumerate(value_cols):
        out = out.withColumn(f"{prefix}{v}", F.col(f"_cum_{i}") + F.sum(v).over(w))
    drop = ["_pid", "_local", "_first", "_size", "_before"]
    drop += [f"_tot_{i}" for i in range(len(value_cols))] + [f"_cum_{i}" for i in range(len(value_cols))]
    return out.drop(*drop)
