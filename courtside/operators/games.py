"""Game-level reshaping of the two-rows-per-game team log.

The team log has one row per team and game.  A game normally has a home row
(matchup 'AAA vs. BBB') and an away row ('BBB @ AAA').  Neutral-site games
list both teams as away; the repair makes the lowest team id the home side
and flags the game.  After the repair every game must have exactly one home
row, and the game table pairs the home row with the away row.

All steps share one hash partitioning on the game id: deduplication by
(game, team), the per-game repair window and the home/away pairing run
without further shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.operators.current import latest_per_key

GAME_COLUMNS = ["game_id", "game_date", "season_year", "minutes_played", "home_team_id",
                "away_team_id", "home_score", "away_score", "overtime", "neutral_site"]


def current_team_rows(logs: DataFrame, game_col: str = "GAME_ID", team_col: str = "TEAM_ID") -> DataFrame:
    """Current row per (game, team), hash-partitioned by game for the steps after it."""
    return latest_per_key(logs.repartition(game_col), [game_col, team_col])


def with_home_flag(df: DataFrame, matchup_col: str = "MATCHUP") -> DataFrame:
    """Add IS_HOME from the matchup text."""
    return df.withColumn("IS_HOME", C.home_flag(matchup_col))


def repair_neutral_site(df: DataFrame, game_col: str = "GAME_ID", team_col: str = "TEAM_ID") -> DataFrame:
    """In games with no home row, make the lowest team id home and set NEUTRAL_SITE = 1.

    Expects IS_HOME; adds NEUTRAL_SITE (0 elsewhere).  A per-game window with
    no ordering: each game holds a handful of rows, so no window partition is
    large even for a team that plays in many games.
    """
    w = Window.partitionBy(game_col)
    neutral = F.sum("IS_HOME").over(w) == 0
    lowest = F.min(team_col).over(w)
    return (df.withColumn("NEUTRAL_SITE", neutral.cast("int"))
              .withColumn("IS_HOME", F.when(F.col("NEUTRAL_SITE") == 1,
                                            (F.col(team_col) == lowest).cast("int"))
                          .otherwise(F.col("IS_HOME"))))


def repaired_team_rows(logs: DataFrame) -> DataFrame:
    """Current rows with home flags after the neutral-site repair."""
    return repair_neutral_site(with_home_flag(current_team_rows(logs)))


def neutral_site_rows(logs: DataFrame) -> DataFrame:
    """Current rows of games whose current rows include no home row."""
    cur = with_home_flag(current_team_rows(logs))
    w = Window.partitionBy("GAME_ID")
    return (cur.withColumn("_homes", F.sum("IS_HOME").over(w))
               .where(F.col("_homes") == 0)
               .select("GAME_ID", "TEAM_ID", "MATCHUP", "PTS", "PULLED_AT"))


def enforce_one_home(repaired: DataFrame, game_col: str = "GAME_ID") -> DataFrame:
    """The repaired rows, failing the job if a game has other than one home row.

    The check is a window sum over the game, which shares the repair's
    partitioning, so it adds no shuffle and no pass: the error is raised while
    the rows are produced.
    """
    homes = F.sum("IS_HOME").over(Window.partitionBy(game_col))
    bad = F.raise_error(F.concat(F.lit("game "), F.col(game_col).cast("string"),
                                 F.lit(" does not have exactly one home row after the neutral-site repair")))
    return (repaired.withColumn("_homes", homes)
                    .withColumn("IS_HOME", F.when(F.col("_homes") == 1, F.col("IS_HOME"))
                                .otherwise(bad.cast("int")))
                    .drop("_homes"))


def home_side_counts(repaired: DataFrame) -> DataFrame:
    """Per game: home_rows, away_rows and neutral_site after the repair."""
    return (repaired.groupBy("GAME_ID")
            .agg(F.sum("IS_HOME").cast("bigint").alias("home_rows"),
                 F.sum(1 - F.col("IS_HOME")).cast("bigint").alias("away_rows"),
                 F.max("NEUTRAL_SITE").cast("int").alias("neutral_site")))


def games_without_one_home_and_away(repaired: DataFrame) -> DataFrame:
    """Games whose rows are not exactly one home and one away row."""
    return home_side_counts(repaired).where(
        (F.col("home_rows") != 1) | (F.col("away_rows") != 1))


@dataclass
class HomeCheck:
    games: int
    neutral_games: int
    bad_games: int

    @property
    def ok(self) -> bool:
        return self.bad_games == 0


class HomeSideError(ValueError):
    """Raised when a game has other than one home row after the repair."""


def check_one_home(repaired: DataFrame, raise_on_error: bool = True) -> HomeCheck:
    """Count games, neutral-site games and games with other than one home row.

    One aggregate job; only three numbers return to the driver.
    """
    per_game = home_side_counts(repaired)
    row = per_game.agg(F.count("*").alias("games"),
                       F.coalesce(F.sum("neutral_site"), F.lit(0)).alias("neutral"),
                       F.count_if(F.col("home_rows") != 1).alias("bad")).first()
    result = HomeCheck(int(row["games"]), int(row["neutral"]), int(row["bad"]))
    if raise_on_error and not result.ok:
        raise HomeSideError(f"{result.bad_games} games do not have exactly one home row")
    return result


def game_rows(repaired: DataFrame, home_columns: tuple[str, ...] = ()) -> DataFrame:
    """One game row per (home row, away row) pair of a game; a one-row game gives none.

    ``home_columns`` are further columns to take from the home row, beside
    date, season and minutes.  The repaired rows are already clustered by game (the repair window shuffled them on GAME_ID), so
    grouping by game adds no exchange; each game holds about two rows, and
    its home and away rows are paired from the group's two short lists.  This
    replaces a self-join, which would recompute the whole pipeline for each side.
    """
    home = F.struct(F.col("GAME_DATE").alias("d"), F.col("SEASON_YEAR").alias("s"), F.col("MIN").alias("m"),
                    F.col("TEAM_ID").alias("t"), F.col("PTS").alias("p"), F.col("NEUTRAL_SITE").alias("n"), *home_columns)
    away = F.struct(F.col("TEAM_ID").alias("t"), F.col("PTS").alias("p"))
    sides = repaired.groupBy("GAME_ID").agg(
        F.collect_list(F.when(F.col("IS_HOME") == 1, home)).alias("_homes"),
        F.collect_list(F.when(F.col("IS_HOME") == 0, away)).alias("_aways"))
    pairs = (sides.select("GAME_ID", F.explode("_homes").alias("h"), "_aways")
                  .select("GAME_ID", "h", F.explode("_aways").alias("a")))
    minutes = C.rounded_minutes(F.col("h.m"))
    return pairs.select(F.col("GAME_ID").cast("bigint").alias("game_id"),
                        C.game_date(F.col("h.d")).alias("game_date"),
                        F.col("h.s").alias("season_year"),
                        minutes.alias("minutes_played"),
                        F.col("h.t").alias("home_team_id"), F.col("a.t").alias("away_team_id"),
                        F.col("h.p").alias("home_score"), F.col("a.p").alias("away_score"),
                        C.overtime_periods(minutes).alias("overtime"),
                        F.col("h.n").cast("int").alias("neutral_site"), *[F.col(f"h.{c}") for c in home_columns])
