"""Current-row selection: one row per key, the most recent pull winning.

Extract feeds repeat rows (exact copies) and re-pull rows (a later pull of
the same key with corrected values).  The current row of a key is the one
with the latest pull time; copies are interchangeable, so which copy is kept
does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "PULLED_AT") -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key.

    Implemented as a ranked window filter; Catalyst turns ``row_number() = 1``
    into a group limit that runs before the shuffle, so at most one row per key
    and input partition crosses the network.  The shuffle is on the key itself,
    which is fine-grained: a hot team spreads over its many games.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_current_rank", F.row_number().over(w))
              .where(F.col("_current_rank") == 1)
              .drop("_current_rank"))


def first_per_key(df: DataFrame, keys: list[str], order_cols: list) -> DataFrame:
    """Keep the first row per key in an explicit order (the 'keep first' dedupe)."""
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .where(F.col("_first_rank") == 1)
              .drop("_first_rank"))
