"""Staging of landed extracts: season selection, parsing, flags, current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.operators.current import first_per_key, latest_per_key


def select_seasons(logs: DataFrame, seasons=None, season_type: str | None = "Regular Season") -> DataFrame:
    """Keep rows of the listed season start years and the exact season type.

    ``seasons=None`` keeps every season; ``season_type=None`` keeps every type.
    Both are plain column predicates, so they reach the Parquet scan (and
    prune partitions when the source is partitioned by season).
    """
    out = logs
    if seasons is not None:
        out = out.where(F.col("SEASON_YEAR").isin(C.season_labels(seasons)))
    if season_type is not None:
        out = out.where(F.col("SEASON_TYPE") == F.lit(season_type))
    return out


def stage_log(logs: DataFrame, keys: list[str], seasons=None,
              season_type: str | None = "Regular Season") -> DataFrame:
    """Current row per key with the date parsed and the W and IS_HOME flags added."""
    cur = latest_per_key(select_seasons(logs, seasons, season_type), keys)
    return (cur.withColumn("GAME_DATE", C.game_date("GAME_DATE"))
               .withColumn("W", C.win_flag("WL"))
               .withColumn("IS_HOME", C.home_flag("MATCHUP"))
               .select(*logs.columns, "W", "IS_HOME"))



def log_counts(staged: DataFrame, game_col="GAME_ID", team_col="TEAM_ID") -> dict:
    """Rows, distinct games and distinct teams of a staged log, in one aggregate."""
    r = staged.agg(F.count("*").alias("rows"), F.count_distinct(game_col).alias("games"),
                   F.count_distinct(team_col).alias("teams")).first()
    return r.asDict()


def team_info_rows(team_info: DataFrame) -> DataFrame:
    """One row per team from per-season team extracts that repeat each team.

    Copies share their team id, so deduplicating on the id is the same as on
    the whole row and hashes one column.
    """
    cols = ["TEAM_ID", "TEAM_CITY", "TEAM_NAME", "TEAM_ABBREVIATION", "TEAM_CONFERENCE",
            "TEAM_DIVISION", "TEAM_CODE", "TEAM_SLUG"]
    return team_info.select(*cols).dropDuplicates(["TEAM_ID"])


ROSTER_COLUMNS = ["TeamID", "SEASON", "LeagueID", "PLAYER", "NICKNAME", "PLAYER_SLUG", "NUM",
                  "POSITION", "HEIGHT", "WEIGHT", "BIRTH_DATE", "AGE", "EXP", "SCHOOL",
                  "PLAYER_ID", "team_name"]


def roster_rows(rosters: DataFrame, team_info: DataFrame, seasons=None) -> DataFrame:
    """One complete roster row per (season, player), the team's full name attached.

    Drops HOW_ACQUIRED, adds team_name (city, space, nickname) by a join to the
    deduplicated team extract, drops rows with any null left, then keeps the
    first row per (SEASON, PLAYER_ID) in the order PULLED_AT, TeamID.  The join
    carries no hint: adaptive execution broadcasts the team side once its
    measured size is under the broadcast threshold and keeps a sort-merge join
    otherwise.
    """
    r = rosters if seasons is None else rosters.where(F.col("SEASON").isin(list(seasons)))
    teams = team_info_rows(team_info).select(
        F.col("TEAM_ID").alias("TeamID"),
        F.concat_ws(" ", "TEAM_CITY", "TEAM_NAME").alias("team_name"))
    joined = r.drop("HOW_ACQUIRED").join(teams, "TeamID", "left")
    complete = joined.na.drop("any", subset=ROSTER_COLUMNS)
    return first_per_key(complete, ["SEASON", "PLAYER_ID"],
                         [F.col("PULLED_AT").asc(), F.col("TeamID").asc()]).select(*ROSTER_COLUMNS)
