"""Data-quality checks that return the offending rows instead of raising.

Parquet tables carry no constraints, so the warehouse enforces keys, foreign
keys, value checks and declared types with these operators before a batch is
written.  Each is a single pass (or one aggregate) over the batch; nothing is
collected except where a caller asks for a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import key_text
from courtside.sources.extracts import COUNTER_NAMES


def team_box_rules() -> list[tuple[str, Column]]:
    """The team box score checks: 17 counters non-negative, made <= attempted for 3 shot types."""
    rules = [(f"{c.lower()}_nonneg", F.col(c) >= 0) for c in COUNTER_NAMES]
    rules += [("fgm_le_fga", F.col("FGM") <= F.col("FGA")),
              ("fg3m_le_fg3a", F.col("FG3M") <= F.col("FG3A")),
              ("ftm_le_fta", F.col("FTM") <= F.col("FTA"))]
    return rules


def rule_violations(df: DataFrame, rules, key_cols) -> DataFrame:
    """One row per (key, rule) where the rule is false; an unknown (null) result passes.

    One scan: each row carries the array of names of its broken rules, which is
    exploded, so the cost does not grow with the number of rules.
    """
    broken = F.filter(F.array(*[F.when(cond == F.lit(False), F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return df.select(*key_cols, F.explode(broken).alias("rule"))


def duplicate_keys(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values held by two or more rows, or with a null part.

    Columns: table_name, key_value (parts joined by '|', null as 'NULL'), rows,
    versions (distinct whole rows among them).  The aggregate is keyed by the
    natural key, so map-side partial aggregation collapses exact repeats before
    the shuffle; ``versions`` hashes each whole row once, with the places of its
    nulls, which the hash of the values alone would skip.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    grouped = (df.select(*keys, row_hash.alias("_row"))
                 .groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_row").alias("versions")))
    return (grouped.where((F.col("rows") > 1) | any_null)
                   .select(F.lit(table_name).alias("table_name"), key_text(*keys).alias("key_value"),
                           "rows", "versions"))


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                relation: str) -> DataFrame:
    """Non-null child values with no parent row, with the number of child rows holding each.

    The child is first reduced to (value, rows) by a partial aggregate, so the
    anti-join shuffles one row per distinct value instead of every child row.
    """
    counts = (child.where(F.col(child_col).isNotNull())
                   .groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return (counts.join(parents, "_v", "left_anti")
                  .select(F.lit(relation).alias("relation"), F.col("_v").cast("string").alias("child_value"),
                          "rows"))
