"""Jobs over the raw team and player game logs: staging, repair, game table.

Each public function taking ``(spark, data_dir)`` returns a lazy DataFrame
over the extracts in ``data_dir``; ``stage_*`` functions also write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.operators import games as G
from courtside.operators import ingest as I
from courtside.operators import quality as Q
from courtside.operators.ordering import with_row_number
from courtside.session import run_dir, saved
from courtside.sources.extracts import SCHEMAS, read_csv_extract, read_extract, union_batches

log = logging.getLogger(__name__)


def _team_logs(spark, data_dir):
    return read_extract(spark, data_dir, "team_game_logs")


def _player_logs(spark, data_dir):
    return read_extract(spark, data_dir, "player_game_logs")


# ---------------------------------------------------------------- staging

def stage_from_csv(spark: SparkSession, csv_path: str, seasons=None,
                   season_type: str | None = "Regular Season") -> DataFrame:
    """Staged team log rows from landed header-CSV extracts (file, glob or folder of season files)."""
    logs = read_csv_extract(spark, csv_path, "team_game_logs")
    declared = SCHEMAS["team_game_logs"].fieldNames()
    if "season" in logs.columns and seasons is not None:
        # season folders: prune whole folders before reading them
        logs = logs.where(F.col("season").isin(C.season_labels(seasons)))
    return I.stage_log(logs.select(*declared), ["GAME_ID", "TEAM_ID"], seasons, season_type)


def _staged(logs: DataFrame, key: str, seasons, season_type: str | None) -> DataFrame:
    return I.stage_log(logs, ["GAME_ID", key], seasons, season_type)


def _written(spark: SparkSession, staged: DataFrame, path: str) -> DataFrame:
    return spark.read.schema(staged.schema).parquet(path).select(staged.columns)


def ingest_team_game_logs(spark: SparkSession, data_dir: str, seasons=None, season_type: str | None = "Regular Season",
                          out_dir: str | None = None) -> DataFrame:
    """Stage the current team log row per (game, team) for the chosen seasons and type, with W and IS_HOME.

    The staged log is written partitioned by season to ``out_dir`` (or a new
    folder below the shared one); rows, games, teams and listed seasons without
    rows are logged, and the written log is returned.
    """
    staged, path = _staged(_team_logs(spark, data_dir), "TEAM_ID", seasons, season_type), out_dir or run_dir(spark, "log")
    log.info("team log: %s", stage_game_log(staged, path, seasons))
    return _written(spark, staged, path)


def ingest_player_game_logs(spark: SparkSession, data_dir: str, seasons=None, season_type: str | None = "Regular Season",
                            out_dir: str | None = None) -> DataFrame:
    """As ``ingest_team_game_logs``, for the current player log row per (game, player)."""
    staged, path = _staged(_player_logs(spark, data_dir), "PLAYER_ID", seasons, season_type), out_dir or run_dir(spark, "log")
    log.info("player log: %s", stage_game_log(staged, path, seasons))
    return _written(spark, staged, path)


def stage_game_log(staged: DataFrame, out_dir: str, seasons=None, team_col="TEAM_ID") -> dict:
    """Write a staged log partitioned by season and report what was staged.

    The row count is observed during the write itself.  Distinct games and
    teams, and the listed seasons with no rows, are counted from the written
    folder, reading only those columns (the seasons from the folder names).
    """
    obs = Observation("staged")
    observed = staged.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").partitionBy("SEASON_YEAR").parquet(out_dir)
    spark = staged.sparkSession
    written = spark.read.parquet(out_dir)
    report = {"rows": int(obs.get["rows"])}
    report.update({k: v for k, v in I.log_counts(written, "GAME_ID", team_col).items() if k != "rows"})
    report["missing_seasons"] = _absent_seasons(spark, out_dir, seasons) if seasons is not None else []
    return report


def _absent_seasons(spark: SparkSession, out_dir: str, seasons) -> list[str]:
    """Listed season labels with no ``SEASON_YEAR=<label>`` folder in a written staged log.

    The folder names are the partition values, so a listing answers it without reading data.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    have = {st.getPath().getName().split("=", 1)[1] for st in fs.listStatus(path)
            if st.isDirectory() and st.getPath().getName().startswith("SEASON_YEAR=")}
    return [s for s in C.season_labels(seasons) if s not in have]


def stack_extracts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All rows of the Parquet extracts at ``paths`` (by label), matched by column name; reports rows per extract.

    A column that an extract lacks is null in its rows.
    """
    extracts = {label: spark.read.parquet(path) for label, path in paths.items()}
    sizes = union_batches([df.agg(F.count("*").alias("rows")).withColumn("extract", F.lit(label))
                           for label, df in extracts.items()])
    for row in sizes.collect():  # one row per extract
        log.info("%s: %d rows", row["extract"], row["rows"])
    widest = max(extracts.values(), key=lambda df: len(df.columns))
    return union_batches(list(extracts.values())).select(widest.columns)


def ingest_team_info(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return one row per team from the repeated per-season team extract."""
    path = out_dir or run_dir(spark, "teams")
    stage_team_info(spark, data_dir, path)
    return spark.read.schema(SCHEMAS["team_info"]).parquet(path)


def ingest_rosters(spark: SparkSession, data_dir: str, seasons=None, out_dir: str | None = None) -> DataFrame:
    """Write and return one complete roster row per (season, player) with the team's full name.

    Logs how many rows were incomplete and which teams have no complete row in a season.
    """
    path = out_dir or run_dir(spark, "rosters")
    log.info("rosters: %s", stage_rosters(spark, data_dir, path, seasons))
    return _written(spark, _rosters(spark, data_dir, seasons), path)


def _rosters(spark: SparkSession, data_dir: str, seasons=None) -> DataFrame:
    return I.roster_rows(read_extract(spark, data_dir, "team_rosters"),
                         read_extract(spark, data_dir, "team_info"), seasons)


def roster_report(spark: SparkSession, data_dir: str, seasons=None) -> dict:
    """Rows dropped as incomplete, and (season, team) pairs with no complete roster row.

    The pairs are compared on the driver: complete rows reduce to at most
    seasons x teams distinct pairs, both bounded by the dimension tables.
    """
    rosters = read_extract(spark, data_dir, "team_rosters")
    if seasons is not None:
        rosters = rosters.where(F.col("SEASON").isin(list(seasons)))
    teams = I.team_info_rows(read_extract(spark, data_dir, "team_info")).select(
        F.col("TEAM_ID").alias("TeamID"), F.concat_ws(" ", "TEAM_CITY", "TEAM_NAME").alias("team_name"))
    joined = rosters.drop("HOW_ACQUIRED").join(teams, "TeamID", "left")
    incomplete = F.greatest(*[F.col(c).isNull().cast("int") for c in I.ROSTER_COLUMNS]) == 1
    dropped = joined.agg(F.count_if(incomplete).alias("n")).first()["n"]
    have = {(r["SEASON"], int(r["TeamID"])) for r in
            joined.where(~incomplete).select("SEASON", "TeamID").distinct().collect()}
    listed = sorted(seasons) if seasons is not None else sorted(
        r[0] for r in rosters.select("SEASON").distinct().collect())
    team_ids = sorted(int(r[0]) for r in teams.select("TeamID").collect())
    missing = [(s, t) for s in listed for t in team_ids if (s, t) not in have]
    return {"dropped_incomplete": int(dropped), "teams_missing": missing}


def stage_team_game_logs(spark: SparkSession, data_dir: str, out_dir: str, seasons=None,
                         season_type: str | None = "Regular Season") -> dict:
    """Write the staged team log partitioned by season; report rows, games, teams and absent seasons."""
    return stage_game_log(_staged(_team_logs(spark, data_dir), "TEAM_ID", seasons, season_type), out_dir, seasons)


def stage_player_game_logs(spark: SparkSession, data_dir: str, out_dir: str, seasons=None,
                           season_type: str | None = "Regular Season") -> dict:
    """Write the staged player log partitioned by season; report rows, games, teams and absent seasons."""
    return stage_game_log(_staged(_player_logs(spark, data_dir), "PLAYER_ID", seasons, season_type), out_dir, seasons)


def stage_team_info(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write the one-row-per-team file; returns its row count."""
    obs = Observation("teams")
    I.team_info_rows(read_extract(spark, data_dir, "team_info")).observe(obs, F.count(F.lit(1)).alias("rows")) \
        .write.mode("overwrite").parquet(out_dir)
    return int(obs.get["rows"])


def stage_rosters(spark: SparkSession, data_dir: str, out_dir: str, seasons=None) -> dict:
    """Write the staged roster partitioned by season and return the roster report."""
    _rosters(spark, data_dir, seasons).write.mode("overwrite").partitionBy("SEASON").parquet(out_dir)
    return roster_report(spark, data_dir, seasons)


# --------------------------------------------------------- game reshaping

def _repaired(spark: SparkSession, data_dir: str, check: bool) -> DataFrame:
    """Home flags after the repair; logs the numbers of games and neutral-site games.

    With ``check``, a game with other than one home row is an error.
    """
    sides = saved(G.repaired_team_rows(_team_logs(spark, data_dir)).select(
        "GAME_ID", "TEAM_ID", "IS_HOME", F.col("NEUTRAL_SITE").cast("int")), "home-sides")
    log.info("home sides: %s", G.check_one_home(sides, raise_on_error=check))
    return sides


def fix_neutral_site_home(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """Home side and neutral-site flag per current (game, team) row after the repair."""
    return _repaired(spark, data_dir, check)


def neutral_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of games in which no row is marked home."""
    return G.neutral_site_rows(_team_logs(spark, data_dir))


def one_home_per_game(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """Games whose repaired rows are not exactly one home and one away row; one-row games are listed, not failed."""
    return G.games_without_one_home_and_away(_repaired(spark, data_dir, check))


def head_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first k raw team log rows in pull order (PULLED_AT, GAME_ID, TEAM_ID)."""
    return (_team_logs(spark, data_dir)
            .select("PULLED_AT", "GAME_ID", "TEAM_ID", "MATCHUP", "PTS")
            .orderBy("PULLED_AT", "GAME_ID", "TEAM_ID").limit(k))


# ----------------------------------------------------------- value checks

def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current team log rows that break the team box score checks, one row per rule."""
    cur = G.current_team_rows(_team_logs(spark, data_dir))
    return Q.rule_violations(cur, Q.team_box_rules(), ["GAME_ID", "TEAM_ID"])


def surrogate_keys(spark: SparkSession, data_dir: str, stored_max: int = 0) -> DataFrame:
    """New team box score ids stored_max + 1 .. stored_max + n, one per current row.

    Ids follow the (GAME_ID, TEAM_ID) order, so a rerun gives the same ids.
    """
    cur = G.current_team_rows(_team_logs(spark, data_dir)).select("GAME_ID", "TEAM_ID")
    return with_row_number(cur, ["GAME_ID", "TEAM_ID"], name="team_box_id",
                           start=int(stored_max) + 1).select("GAME_ID", "TEAM_ID", "team_box_id")


# ------------------------------------------------------------- summaries

def _summary(df: DataFrame, name: str, has_player: bool) -> DataFrame:
    players = F.count_distinct("PLAYER_ID") if has_player else F.lit(None).cast("bigint")
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                  F.count_distinct("GAME_ID").alias("games"), F.count_distinct("TEAM_ID").alias("teams"),
                  players.alias("players"))


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct games, teams and players of each raw game log."""
    return _summary(_team_logs(spark, data_dir), "team_game_logs", False).unionByName(
        _summary(_player_logs(spark, data_dir), "player_game_logs", True))


SMALL_DISTINCT = 1000


def approx_distinct_counts(df: DataFrame, cols, rsd: float = 0.01) -> dict:
    """Row count and distinct counts by HyperLogLog++, exact for columns with few values.

    One pass counts the rows and estimates every column.  A column whose
    estimate is near or under ``SMALL_DISTINCT`` is then counted exactly; such
    a count keeps a hash table of at most a few thousand entries per task, so
    the second pass is a cheap scan of that one column.
    """
    est = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.approx_count_distinct(c, rsd).alias(c) for c in cols]).first().asDict()
    small = [c for c in cols if est[c] < SMALL_DISTINCT * 1.1]
    if small:
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in small]).first().asDict()
        est.update(exact)
    return {c: int(v) for c, v in est.items()}


def approx_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As log_summary, with estimated distinct counts (within about 3% at 1% deviation)."""
    rows = []
    for name, df, has_player in (("team_game_logs", _team_logs(spark, data_dir), False),
                                 ("player_game_logs", _player_logs(spark, data_dir), True)):
        cols = ["GAME_ID", "TEAM_ID"] + (["PLAYER_ID"] if has_player else [])
        est = approx_distinct_counts(df, cols)
        rows.append((name, est["_rows"], est["GAME_ID"], est["TEAM_ID"], est.get("PLAYER_ID")))
    return spark.createDataFrame(
        rows, "table_name string, rows bigint, games bigint, teams bigint, players bigint")
