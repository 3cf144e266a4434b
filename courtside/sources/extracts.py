"""Declared schemas of the raw league extracts and the modelling tables.

Extracts are read with these schemas instead of inferring types, so a file
whose columns drift is caught at read time, and Parquet scans only ever read
the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()

# The twenty box-score statistics in extract order: (name, type).
STATS = [
    ("FGM", L), ("FGA", L), ("FG_PCT", D), ("FG3M", L), ("FG3A", L), ("FG3_PCT", D),
    ("FTM", L), ("FTA", L), ("FT_PCT", D), ("OREB", L), ("DREB", L), ("REB", L),
    ("AST", L), ("TOV", L), ("STL", L), ("BLK", L), ("BLKA", L), ("PF", L),
    ("PFD", L), ("PTS", L),
]
STAT_NAMES = [n for n, _ in STATS]
PCT_NAMES = ["FG_PCT", "FG3_PCT", "FT_PCT"]
COUNTER_NAMES = [n for n in STAT_NAMES if n not in PCT_NAMES]

_LOG_TAIL = [("GAME_ID", S), ("GAME_DATE", S), ("MATCHUP", S), ("WL", S), ("MIN", D),
             *STATS, ("PLUS_MINUS", L), ("SEASON_TYPE", S), ("PULLED_AT", T.TimestampNTZType())]


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "team_info": _schema([
        ("TEAM_ID", L), ("TEAM_CITY", S), ("TEAM_NAME", S), ("TEAM_ABBREVIATION", S),
        ("TEAM_CONFERENCE", S), ("TEAM_DIVISION", S), ("TEAM_CODE", S), ("TEAM_SLUG", S)]),
    "player_index": _schema([
        ("PERSON_ID", L), ("PLAYER_LAST_NAME", S), ("PLAYER_FIRST_NAME", S), ("PLAYER_SLUG", S),
        ("TEAM_ID", L), ("TEAM_ABBREVIATION", S), ("JERSEY_NUMBER", S), ("POSITION", S),
        ("HEIGHT", S), ("WEIGHT", S), ("COLLEGE", S), ("COUNTRY", S), ("DRAFT_YEAR", L),
        ("DRAFT_ROUND", L), ("DRAFT_NUMBER", L), ("ROSTER_STATUS", D), ("FROM_YEAR", L),
        ("TO_YEAR", L)]),
    "team_rosters": _schema([
        ("TeamID", L), ("SEASON", S), ("LeagueID", S), ("PLAYER", S), ("NICKNAME", S),
        ("PLAYER_SLUG", S), ("NUM", S), ("POSITION", S), ("HEIGHT", S), ("WEIGHT", S),
        ("BIRTH_DATE", S), ("AGE", D), ("EXP", S), ("SCHOOL", S), ("PLAYER_ID", L),
        ("HOW_ACQUIRED", S), ("PULLED_AT", T.TimestampNTZType())]),
    "team_game_logs": _schema([
        ("SEASON_YEAR", S), ("TEAM_ID", L), ("TEAM_ABBREVIATION", S), ("TEAM_NAME", S),
        *_LOG_TAIL]),
    "player_game_logs": _schema([
        ("SEASON_YEAR", S), ("PLAYER_ID", L), ("PLAYER_NAME", S), ("TEAM_ID", L),
        ("TEAM_ABBREVIATION", S), ("TEAM_NAME", S), *_LOG_TAIL]),
    "applicants": _schema([("APP_ID", L), ("GPA", D), ("GMAT", L), ("De", S), ("Group", L)]),
    "colleges": _schema([
        ("COLLEGE_ID", L), ("Name", S), ("Private", S), ("Apps", L), ("Accept", L),
        ("Enroll", L), ("Top10perc", L), ("Top25perc", L), ("F_Undergrad", L),
        ("P_Undergrad", L), ("Outstate", L), ("Room_Board", L), ("Books", L),
        ("Personal", L), ("PhD", L), ("Terminal", L), ("S_F_Ratio", D),
        ("perc_alumni", L), ("Expend", L), ("Grad_Rate", L)]),
}

# Natural keys of each extract (what identifies one logical record).
NATURAL_KEYS: dict[str, list[str]] = {
    "team_info": ["TEAM_ID"],
    "player_index": ["PERSON_ID"],
    "team_rosters": ["TeamID", "SEASON", "PLAYER_ID"],
    "team_game_logs": ["GAME_ID", "TEAM_ID"],
    "player_game_logs": ["GAME_ID", "PLAYER_ID"],
    "applicants": ["APP_ID"],
    "colleges": ["COLLEGE_ID"],
}


def table_path(base_dir: str, name: str) -> str:
    """Location of one extract below a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_extract(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "nullValue": "",
               "emptyValue": "\"\""}


def read_csv_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read header CSV extracts (a file, glob or folder) with the declared schema.

    Columns are matched by header name, not position (``enforceSchema`` off):
    a file whose header lacks a declared column, or names them differently, is
    an error instead of being read into the wrong columns.
    """
    return spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(SCHEMAS[name]).csv(path)


def write_csv_extract(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a staging extract as header CSV (timestamps to the microsecond)."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def union_batches(frames) -> DataFrame:
    """Stack extract batches by column name, keeping repeats; a column absent from a batch is null there."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Keep and rename source columns to a target's (source, target) pairs, in target order.

    A missing source column is an error, reported before any job runs.
    """
    missing = [src for src, _ in columns if src not in df.columns]
    if missing:
        raise ValueError(f"source columns missing: {missing}")
    return df.select(*[df[src].alias(dst) for src, dst in columns])
