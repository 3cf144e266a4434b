"""Season reports from the game logs: standings, player statistics, ratings, game features, reconciliation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators import games as G
from courtside.operators.current import latest_per_key
from courtside.operators.ingest import team_info_rows
from courtside.operators.loading import prepare_draft
from courtside.operators.smoothing import lowess_at_values
from courtside.sources.extracts import COUNTER_NAMES, read_extract

REGULAR = "Regular Season"


def _games(spark: SparkSession, data_dir: str, *home_columns: str) -> DataFrame:
    return G.game_rows(G.repaired_team_rows(read_extract(spark, data_dir, "team_game_logs")), home_columns)


def _sides(games: DataFrame) -> DataFrame:
    """Two rows per game, one for each team: its score, the other's, and whether it was home (null: neutral site)."""
    def side(team: str, other: str, home: bool):
        return F.struct(F.col(f"{team}_team_id").alias("team_id"), F.col(f"{team}_score").alias("score"),
                        F.col(f"{other}_score").alias("against"),
                        F.when(F.col("neutral_site") == 0, F.lit(home)).alias("home"))
    return games.select("season_year", "game_date", F.inline(F.array(
        side("home", "away", True), side("away", "home", False))))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses, points and conference rank of every listed team per regular season.

    The higher score wins.  Wins at neutral sites count neither as home nor as away
    wins.  Teams with an equal share of wins share a rank.
    """
    games = _games(spark, data_dir, "SEASON_TYPE").where(F.col("SEASON_TYPE") == REGULAR)
    won, lost = F.col("score") > F.col("against"), F.col("score") < F.col("against")
    records = _sides(games).groupBy("season_year", "team_id").agg(
        F.count("*").alias("games"), F.count_if(won).alias("wins"), F.count_if(lost).alias("losses"),
        F.count_if(won & F.col("home")).alias("home_wins"), F.count_if(won & ~F.col("home")).alias("away_wins"),
        F.sum("score").alias("points_for"), F.sum("against").alias("points_against"))
    teams = team_info_rows(read_extract(spark, data_dir, "team_info")).select(
        F.col("TEAM_ID").alias("team_id"), F.concat_ws(" ", "TEAM_CITY", "TEAM_NAME").alias("team_name"),
        F.col("TEAM_CONFERENCE").alias("conference"))
    share = records.join(teams, "team_id").withColumn("win_pct", F.col("wins") / F.col("games"))
    # a conference holds a few teams a season
    place = Window.partitionBy("season_year", "conference").orderBy(F.col("win_pct").desc())
    return share.withColumn("conference_rank", F.rank().over(place)).select(
        "season_year", "team_id", "team_name", "conference", "games", "wins", "losses", "home_wins", "away_wins",
        "points_for", "points_against", "win_pct", "conference_rank")


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season totals, averages and shooting shares of every player, per season and as ``career``."""
    rows = latest_per_key(read_extract(spark, data_dir, "player_game_logs"), ["GAME_ID", "PLAYER_ID"])
    rows = rows.where(F.col("SEASON_TYPE") == REGULAR)

    def shooting(kind: str) -> list:
        both = F.col(f"{kind}M").isNotNull() & F.col(f"{kind}A").isNotNull()
        return [F.sum(F.when(both, F.col(f"{kind}{part}"))).alias(f"{kind}{part}") for part in "MA"]

    totals = [F.sum(c).alias(c) for c in ("MIN", "PTS", "REB", "AST")]
    kinds = {"FG": "fg_pct", "FG3": "fg3_pct", "FT": "ft_pct"}
    seasons = rows.groupBy("PLAYER_ID", F.col("SEASON_YEAR").alias("season")).agg(
        F.collect_set("TEAM_ID").alias("teams"), F.count("*").alias("games"), *totals,
        *[c for kind in kinds for c in shooting(kind)])
    sums = ["games", "MIN", "PTS", "REB", "AST", *[f"{kind}{part}" for kind in kinds for part in "MA"]]
    careers = seasons.groupBy("PLAYER_ID").agg(
        F.lit("career").alias("season"), F.flatten(F.collect_list("teams")).alias("teams"),
        *[F.sum(c).alias(c) for c in sums])
    names = read_extract(spark, data_dir, "player_index").select(
        F.col("PERSON_ID").alias("PLAYER_ID"), F.col("PLAYER_FIRST_NAME").alias("first_name"),
        F.col("PLAYER_LAST_NAME").alias("last_name"))
    per_game = [(F.col(c) / F.col("games")).alias(f"{c.lower()}_per_game") for c in ("PTS", "REB", "AST")]
    return seasons.unionByName(careers).join(names, "PLAYER_ID", "left").select(
        F.col("PLAYER_ID").alias("player_id"), "season", "first_name", "last_name",
        F.size(F.array_distinct("teams")).cast("long").alias("teams"), "games", F.col("MIN").alias("minutes"),
        F.col("PTS").alias("pts"), F.col("REB").alias("reb"), F.col("AST").alias("ast"), *per_game,
        *[F.try_divide(F.col(f"{kind}M"), F.col(f"{kind}A")).alias(name) for kind, name in kinds.items()])


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game with both teams' record in the season before that date, and whether the home side won.

    Results are added up per team and date first, so games on the same date never
    tell each other's outcome.
    """
    games = _games(spark, data_dir)
    days = _sides(games).groupBy("season_year", "team_id", "game_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("score") > F.col("against")).alias("wins"),
        F.sum(F.col("score") - F.col("against")).alias("margin"))
    # a team plays about a hundred days a season
    by_date = Window.partitionBy("season_year", "team_id").orderBy("game_date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    played = F.sum("n").over(before)
    form = days.select(
        "season_year", "team_id", "game_date", F.coalesce(played, F.lit(0)).alias("prior_games"),
        (F.sum("wins").over(before) / played).alias("win_pct"), (F.sum("margin").over(before) / played).alias("margin"),
        F.date_diff("game_date", F.lag("game_date").over(by_date)).alias("rest_days"))
    features = ["prior_games", "win_pct", "margin", "rest_days"]
    for side in ("home", "away"):
        games = games.join(form.select("season_year", "game_date", F.col("team_id").alias(f"{side}_team_id"),
                                       *[F.col(c).alias(f"{side}_{c}") for c in features]),
                           ["season_year", "game_date", f"{side}_team_id"])
    return games.select("game_id", "game_date", "season_year", "home_team_id", "away_team_id", "neutral_site",
                        (F.col("home_score") > F.col("away_score")).cast("int").alias("home_win"),
                        *[f"{side}_{c}" for side in ("home", "away") for c in features])


def season_ratings(pairs: pd.DataFrame, alpha: float) -> pd.DataFrame:
    """Ridge ratings of one season from its pairings: home and away team, neutral site, games and summed margin.

    The home advantage has no penalty and is left out of neutral-site games.
    """
    teams = np.unique(pairs[["home_team_id", "away_team_id"]].to_numpy())
    design = np.zeros((len(pairs), len(teams) + 1))
    rows = np.arange(len(pairs))
    design[rows, np.searchsorted(teams, pairs["home_team_id"])] += 1
    design[rows, np.searchsorted(teams, pairs["away_team_id"])] -= 1
    design[:, -1] = pairs["neutral_site"] == 0
    weight = pairs["games"].to_numpy(float)
    left = (design * weight[:, None]).T @ design + alpha * np.diag([1.0] * len(teams) + [0.0])
    right = design.T @ pairs["margin"].to_numpy(float)
    if not design[:, -1].any():
        left[-1, -1] = 1
    found = np.linalg.lstsq(left, right, rcond=None)[0].round(6) + 0.0
    played = np.abs(design[:, :-1]).T @ weight
    return pd.DataFrame({"season_year": pairs["season_year"].iloc[0], "team_id": teams, "games": played.astype(int),
                         "rating": found[:-1], "home_advantage": found[-1]})


def team_ratings(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Opponent-adjusted rating of every team per season, in points, with the season's home advantage.

    Games are added up per pairing first, so a season's task gets at most one row
    per pair of teams and kind of site.
    """
    pairs = _games(spark, data_dir).groupBy("season_year", "home_team_id", "away_team_id", "neutral_site").agg(
        F.count("*").alias("games"), F.sum(F.col("home_score") - F.col("away_score")).alias("margin"))
    return pairs.groupBy("season_year").applyInPandas(
        lambda season: season_ratings(season, alpha),
        "season_year string, team_id long, games long, rating double, home_advantage double")


def reconcile_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters in which a team's row differs from the sum of its players' rows.

    A counter that is null in any of the rows is unknown and not compared.  A game
    and team in only one log gives one row, ``rows``, with both logs' row counts.
    """
    keys = ["GAME_ID", "TEAM_ID"]
    team = latest_per_key(read_extract(spark, data_dir, "team_game_logs"), keys).select(
        *keys, F.struct(*COUNTER_NAMES).alias("team"), F.lit(1).cast("long").alias("team_rows"))
    players = latest_per_key(read_extract(spark, data_dir, "player_game_logs"), ["GAME_ID", "PLAYER_ID"])
    players = players.groupBy(*keys).agg(
        F.struct(*[F.when(F.count(c) == F.count("*"), F.sum(c)).alias(c) for c in COUNTER_NAMES]).alias("players"),
        F.count("*").alias("player_rows"))
    none = F.lit(0).cast("long")
    counters = F.array(*[F.struct(F.lit(c).alias("stat"), F.col(f"team.{c}").alias("team_value"),
                                  F.col(f"players.{c}").alias("player_total")) for c in COUNTER_NAMES])
    alone = F.array(F.struct(F.lit("rows").alias("stat"), F.coalesce("team_rows", none).alias("team_value"),
                             F.coalesce("player_rows", none).alias("player_total")))
    both = F.col("team_rows").isNotNull() & F.col("player_rows").isNotNull()
    return team.join(players, keys, "full").select(*keys, F.inline(
        F.when(both, F.filter(counters, lambda s: s["team_value"] != s["player_total"])).otherwise(alone)))


def scoring_trend(spark: SparkSession, data_dir: str, span: float = 2 / 3) -> DataFrame:
    """Mean points and their smooth trend at every game date: ``game_date, games, mean_points, trend``.

    The trend is a local line through both sides' points together, robust against a
    few wild games; ``span`` is the share of all games that each fit looks at.
    """
    day = F.unix_date("game_date").alias("x")
    found = lowess_at_values(_games(spark, data_dir).select(day, (F.col("home_score") + F.col("away_score")).alias("y")), span)
    return found.select(F.date_from_unix_date(F.col("x").cast("int")).alias("game_date"), F.col("n").alias("games"),
                        F.col("mean").alias("mean_points"), "trend")


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's spells: longest runs of consecutive games for one team, in order."""
    rows = latest_per_key(read_extract(spark, data_dir, "player_game_logs"), ["GAME_ID", "PLAYER_ID"])
    games = rows.select(F.col("PLAYER_ID").alias("player_id"), F.col("TEAM_ID").alias("team_id"),
                        F.to_date(F.substring("GAME_DATE", 1, 10)).alias("game_date"), F.col("GAME_ID").cast("bigint").alias("game_id"))
    # a player has a few thousand games at most
    order = Window.partitionBy("player_id").orderBy("game_date", "game_id")
    moved = (~F.col("team_id").eqNullSafe(F.lag("team_id").over(order)) | (F.row_number().over(order) == 1)).cast("int")
    spells = games.withColumn("moved", moved).withColumn("spell", F.sum("moved").over(order).cast("int"))
    return spells.groupBy("player_id", "spell").agg(
        F.first("team_id").alias("team_id"), F.min("game_date").alias("first_game"), F.max("game_date").alias("last_game"),
        F.count("*").alias("games"))


def draft_review(spark: SparkSession, data_dir: str, start_year: int | None = 2000, end_year: int | None = None) -> DataFrame:
    """Draft position against regular-season points, ranked within each draft year.

    ``surplus`` is positive for players who did better than their pick.  Players
    without a game have 0 points; equal picks or points share a rank.
    """
    rows = latest_per_key(read_extract(spark, data_dir, "player_game_logs"), ["GAME_ID", "PLAYER_ID"])
    careers = rows.where(F.col("SEASON_TYPE") == REGULAR).groupBy(F.col("PLAYER_ID").alias("player_id")).agg(
        F.count("*").alias("games"), F.sum("PTS").alias("pts"))
    drafts = prepare_draft(read_extract(spark, data_dir, "player_index"), start_year, end_year).where("draft_pick is not null")
    none = F.lit(0).cast("bigint")
    records = drafts.join(careers, "player_id", "left").select(
        "player_id", "draft_year", "draft_pick", F.coalesce("games", none).alias("games"), F.coalesce("pts", none).alias("pts"))
    year = Window.partitionBy("draft_year")  # a draft has some sixty picks
    ranked = records.withColumn("pick_rank", F.rank().over(year.orderBy("draft_pick"))).withColumn(
        "pts_rank", F.rank().over(year.orderBy(F.desc("pts"))))
    return ranked.withColumn("surplus", F.col("pick_rank") - F.col("pts_rank"))
