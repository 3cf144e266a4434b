"""Structured Streaming jobs that keep staged tables current as extract files arrive.

Files landing in a source folder are read as a stream; each micro-batch is
merged into a versioned staged table (latest pull per key wins, see
``courtside.operators.merge``), whose seasons are cut into buckets by game: only
the buckets that the batch touches are rewritten.  The stream's checkpoint records which files were consumed;
the merge for batch ``b`` writes version ``b`` from the copies below it, so a
batch replayed after a crash rewrites the same version with the same content.
Stopping and restarting at any point therefore ends in the same table with
no key twice.

The game table is maintained the same way: each micro-batch first updates the
staged team rows, then rebuilds only the games whose ids the batch touched
(their rows are selected by a semi-join on the touched ids) and replaces
those games in their buckets of the game table.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.operators import games as G
from courtside.operators.merge import (current_partitions, part_label, read_partitioned, touched_folders,
                                       upsert_partitioned, write_parts)
from courtside.sources.extracts import SCHEMAS

log = logging.getLogger(__name__)

#: Parts of a season; a stored table keeps the number that it began with.
BUCKETS = 4


def staged_view(raw_current: DataFrame) -> DataFrame:
    """The staged log columns: GAME_DATE as a date, W and IS_HOME added."""
    cols = raw_current.columns
    return (raw_current.withColumn("GAME_DATE", C.game_date("GAME_DATE"))
            .withColumn("W", C.win_flag("WL")).withColumn("IS_HOME", C.home_flag("MATCHUP"))
            .select(*cols, "W", "IS_HOME"))


def _source(spark: SparkSession, source_dir: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source_dir)


def _run(stream: DataFrame, fn, checkpoint_dir: str, timeout_s: int | None) -> None:
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    if not q.awaitTermination(timeout_s) and timeout_s is not None:
        q.stop()
        raise TimeoutError(f"the stream did not consume its input within {timeout_s} seconds")
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _start(stream: DataFrame, fn, checkpoint_dir: str, interval: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_dir)
            .trigger(processingTime=interval).start())


def _log_merge(staged_dir: str, keys: list[str]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitioned(batch.sparkSession, staged_dir, batch, keys, "PULLED_AT", "SEASON_YEAR",
                           version=int(batch_id), buckets=BUCKETS)
    return merge


def run_log_upsert(spark: SparkSession, source_dir: str, table: str, keys: list[str], staged_dir: str,
                   checkpoint_dir: str, max_files_per_batch: int | None = None,
                   timeout_s: int | None = None) -> None:
    """Consume every file now in ``source_dir`` into the staged table, then stop."""
    _run(_source(spark, source_dir, table, max_files_per_batch), _log_merge(staged_dir, keys), checkpoint_dir,
         timeout_s)


def start_log_upsert(spark: SparkSession, source_dir: str, table: str, keys: list[str], staged_dir: str,
                     checkpoint_dir: str, interval: str = "1 minute",
                     max_files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the staged table current while files keep arriving; returns the running query.

    The same merge and checkpoint as ``run_log_upsert``, so a query stopped here
    can be resumed by either.
    """
    return _start(_source(spark, source_dir, table, max_files_per_batch), _log_merge(staged_dir, keys),
                  checkpoint_dir, interval)


def staged_log(spark: SparkSession, staged_dir: str, table: str) -> DataFrame:
    """Current staged rows with the derived columns."""
    cur = read_partitioned(spark, staged_dir, SCHEMAS[table])
    if cur is None:
        cur = spark.createDataFrame([], SCHEMAS[table])
    return staged_view(cur)


def _game_merge(staged_dir: str, games_dir: str):
    keys = ["GAME_ID", "TEAM_ID"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        b = int(batch_id)
        batch = batch.persist()
        upsert_partitioned(s, staged_dir, batch, keys, "PULLED_AT", "SEASON_YEAR", version=b, buckets=BUCKETS)
        staged = read_partitioned(s, staged_dir, SCHEMAS["team_game_logs"])
        touched = batch.select("GAME_ID", "SEASON_YEAR").distinct()
        # only the touched games' current rows are re-read and re-paired
        rows = staged.join(touched, ["GAME_ID", "SEASON_YEAR"], "left_semi")
        repaired = G.repair_neutral_site(G.with_home_flag(rows))
        new_games = G.game_rows(repaired)
        upsert_games(s, games_dir, new_games, touched, b)
        sides = rows.groupBy("GAME_ID").count().where(F.col("count") < 2).count()
        log.info("batch %d: %d touched games still missing a side", b, sides)
        batch.unpersist()

    return merge


def run_game_build(spark: SparkSession, source_dir: str, staged_dir: str, games_dir: str, checkpoint_dir: str,
                   max_files_per_batch: int | None = None, timeout_s: int | None = None) -> None:
    """Keep the staged team rows and the game table current from arriving team log files, then stop."""
    _run(_source(spark, source_dir, "team_game_logs", max_files_per_batch), _game_merge(staged_dir, games_dir),
         checkpoint_dir, timeout_s)


def start_game_build(spark: SparkSession, source_dir: str, staged_dir: str, games_dir: str, checkpoint_dir: str,
                     interval: str = "1 minute", max_files_per_batch: int | None = None) -> StreamingQuery:
    """The game build running continuously; returns the running query (resumable by ``run_game_build``)."""
    return _start(_source(spark, source_dir, "team_game_logs", max_files_per_batch),
                  _game_merge(staged_dir, games_dir), checkpoint_dir, interval)


def upsert_games(spark: SparkSession, games_dir: str, new_games: DataFrame, touched: DataFrame, version: int) -> None:
    """Replace the touched games in their buckets of the game table."""
    prior = current_partitions(spark, games_dir, version)
    ids = touched.select(F.col("GAME_ID").cast("bigint").alias("game_id"), F.col("SEASON_YEAR").alias("season_year"))
    label = part_label("season_year", "game_id", BUCKETS)
    olds = touched_folders(prior, sorted(r[0] for r in ids.select(label).distinct().collect()), BUCKETS)
    ids = ids.select("game_id")
    games = new_games
    if olds:
        kept = spark.read.parquet(*olds).join(ids, "game_id", "left_anti")
        games = kept.unionByName(new_games)
    write_parts(games, label, os.path.join(games_dir, f"version={version}"))


def games_missing_a_side(spark: SparkSession, staged_dir: str) -> DataFrame:
    """Games whose staged rows are fewer than two (still waiting for a side)."""
    cur = read_partitioned(spark, staged_dir, SCHEMAS["team_game_logs"])
    return cur.groupBy("GAME_ID").count().where(F.col("count") < 2).select("GAME_ID")


def current_games(spark: SparkSession, games_dir: str) -> DataFrame | None:
    return read_partitioned(spark, games_dir)
