"""Profiling jobs over the extracts and modelling tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import features as FE
from courtside.operators import profile as PR
from courtside.sources.extracts import read_extract, table_path

ROLE_DEFAULTS = {
    "colleges": ("Apps", "COLLEGE_ID", ()),
    "applicants": ("Group", "APP_ID", ("De",)),
}


def column_profile(spark: SparkSession, data_dir: str, table: str = "player_game_logs") -> DataFrame:
    """Type, null count and exact distinct count of every column of a table."""
    return PR.column_profile(read_extract(spark, data_dir, table))


def column_roles(spark: SparkSession, data_dir: str, table: str = "colleges", response: str | None = None,
                 id_col: str | None = None, excluded=None) -> DataFrame:
    """Role of every column of a modelling table: response, id, excluded, numeric or categorical."""
    d_resp, d_id, d_excl = ROLE_DEFAULTS.get(table, (None, None, ()))
    df = spark.read.parquet(table_path(data_dir, table))  # the types that the files have, not those declared
    rows = FE.column_roles(df, response or d_resp, id_col or d_id, d_excl if excluded is None else excluded)
    return spark.createDataFrame(rows, "column_name string, role string")


def _numeric(df, id_col):
    return FE.numeric_columns(df, exclude=(id_col,))


def describe(spark: SparkSession, data_dir: str, table: str = "colleges", id_col: str = "COLLEGE_ID") -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of every numeric column."""
    df = read_extract(spark, data_dir, table)
    return PR.describe(df, _numeric(df, id_col))


def approx_describe(spark: SparkSession, data_dir: str, table: str = "colleges",
                    id_col: str = "COLLEGE_ID") -> DataFrame:
    """As describe, with quartiles from a quantile sketch (rank error within 1e-4 of the count)."""
    df = read_extract(spark, data_dir, table)
    return PR.describe(df, _numeric(df, id_col), approx=True)


def histogram(spark: SparkSession, data_dir: str, column: str = "Apps", bins: int = 20) -> DataFrame:
    return PR.histogram(read_extract(spark, data_dir, "colleges"), column, bins)


def box_stats(spark: SparkSession, data_dir: str, group: str = "Private", value: str = "Apps") -> DataFrame:
    return PR.box_stats(read_extract(spark, data_dir, "colleges"), group, value)


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every ordered pair of numeric college columns over their complete pairs."""
    df = read_extract(spark, data_dir, "colleges")
    return PR.pearson_pairs(df, _numeric(df, "COLLEGE_ID"))
