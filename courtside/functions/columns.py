"""Column expressions shared by the loading jobs.

All are native Spark expressions, so they stay inside whole-stage code
generation and push down where Catalyst allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def season_label(year) -> Column:
    """Season label of a start year: 2023 gives '2023-24', 1999 gives '1999-00'."""
    y = _c(year)
    return F.format_string("%d-%02d", y, (y + 1) % 100)


def season_labels(years) -> list[str]:
    """The same label for plain Python integers (used for filter lists)."""
    return [f"{int(y)}-{(int(y) + 1) % 100:02d}" for y in years]


def game_date(col) -> Column:
    """Calendar date from the first ten characters of a game timestamp text."""
    return F.to_date(F.substring(_c(col), 1, 10))


def win_flag(col) -> Column:
    """1 when the result is 'W', 0 otherwise (a missing result counts as 0)."""
    return F.when(_c(col).eqNullSafe("W"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def home_flag(col) -> Column:
    """1 when the matchup text contains 'vs' followed by any character ('vs.', 'vs ')."""
    return F.when(_c(col).rlike("vs."), F.lit(1)).otherwise(F.lit(0)).cast("int")


def rounded_minutes(col) -> Column:
    """Minutes rounded half to even to a whole number."""
    return F.bround(_c(col), 0).cast("int")


def overtime_periods(minutes) -> Column:
    """Overtime count from whole minutes played: max(floor((m - 48) / 5), 0), null kept."""
    m = _c(minutes)
    return F.when(m.isNull(), F.lit(None)).otherwise(
        F.greatest(F.floor((m - F.lit(48)) / F.lit(5)), F.lit(0))).cast("int")


def key_text(*cols) -> Column:
    """Key parts as text joined by '|', a null part written as 'NULL'."""
    return F.concat_ws("|", *[F.coalesce(_c(c).cast("string"), F.lit("NULL")) for c in cols])


def lower_names(df):
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])
