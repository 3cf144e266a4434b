"""Stream upserts: files arriving in pull order, a stop and a restart, late older rows."""

import datetime as dt
import os

import pytest
from courtside.operators.merge import read_current, upsert_version
from courtside.sources.extracts import SCHEMAS
from courtside.streaming import upsert as SU

T0 = dt.datetime(2021, 1, 6)


def row(game, team, pts, pulled, matchup="AAA vs. BBB"):
    d = dict.fromkeys(f.name for f in SCHEMAS["team_game_logs"].fields)
    d.update(SEASON_YEAR="2020-21", TEAM_ID=team, GAME_ID=game, GAME_DATE="2021-01-05T00:00:00", MATCHUP=matchup,
             WL="W", MIN=48.0, PTS=pts, SEASON_TYPE="Regular Season", PULLED_AT=pulled)
    return tuple(d[f.name] for f in SCHEMAS["team_game_logs"].fields)


def land(spark, rows, folder, name):
    df = spark.createDataFrame(rows, SCHEMAS["team_game_logs"]).coalesce(1)
    tmp = folder + "_tmp_" + name
    df.write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_stream_upsert_survives_restart_and_ignores_older_rows(spark, tmp_path):
    src = str(tmp_path / "landing")
    os.makedirs(src)
    staged, ckpt, games = (str(tmp_path / n) for n in ("staged", "ckpt", "games"))
    later = T0 + dt.timedelta(days=2)
    land(spark, [row("0001", 1, 100, T0), row("0002", 3, 90, T0)], src, "a")
    SU.run_game_build(spark, src, staged, games, ckpt)
    assert {r.GAME_ID for r in SU.games_missing_a_side(spark, staged).collect()} == {"0001", "0002"}
    # second run after a stop: the other sides arrive, one corrected row and one late older row
    land(spark, [row("0001", 2, 95, T0, "BBB @ AAA"), row("0001", 1, 101, later)], src, "b")
    land(spark, [row("0001", 1, 80, T0 - dt.timedelta(days=1)), row("0002", 4, 70, T0, "DDD @ CCC")], src, "c")
    SU.run_game_build(spark, src, staged, games, ckpt, max_files_per_batch=1)
    got = {(r.home_team_id, r.home_score, r.away_score)
           for r in SU.current_games(spark, games).collect()}
    assert got == {(1, 101, 95), (3, 90, 70)}
    assert SU.staged_log(spark, staged, "team_game_logs").count() == 4
    # a restart with nothing new changes nothing
    SU.run_game_build(spark, src, staged, games, ckpt)
    assert SU.current_games(spark, games).count() == 2


def test_versioned_merge_keeps_latest_and_is_repeatable(spark, tmp_path):
    base = str(tmp_path / "t")
    a = spark.createDataFrame([(1, 10, T0), (2, 20, T0)], "k long, v long, ts timestamp_ntz")
    b = spark.createDataFrame([(1, 11, T0 + dt.timedelta(1)), (2, 19, T0 - dt.timedelta(1))],
                              "k long, v long, ts timestamp_ntz")
    upsert_version(spark, base, a, ["k"], "ts")
    upsert_version(spark, base, b, ["k"], "ts")
    first = sorted(tuple(r) for r in read_current(spark, base).select("k", "v").collect())
    upsert_version(spark, base, b, ["k"], "ts")
    assert sorted(tuple(r) for r in read_current(spark, base).select("k", "v").collect()) == first == [(1, 11), (2, 20)]


def test_partitioned_merge_rewrites_only_touched_partitions(spark, tmp_path):
    from courtside.operators.merge import current_partitions, read_partitioned, upsert_partitioned
    base = str(tmp_path / "p")
    schema = "k long, season string, v long, ts timestamp_ntz"
    first = spark.createDataFrame([(1, "a", 1, T0), (2, "b", 2, T0)], schema)
    upsert_partitioned(spark, base, first, ["k"], "ts", "season")
    before = current_partitions(spark, base)
    late = spark.createDataFrame([(1, "a", 5, T0 + dt.timedelta(1)), (3, "a", 7, T0)], schema)
    v = upsert_partitioned(spark, base, late, ["k"], "ts", "season")
    after = current_partitions(spark, base)
    assert after["b"] == before["b"] and after["a"] != before["a"]
    got = sorted(tuple(r) for r in read_partitioned(spark, base).select("k", "v").collect())
    assert got == [(1, 5), (2, 2), (3, 7)]
    # replaying the same version gives the same table
    upsert_partitioned(spark, base, late, ["k"], "ts", "season", version=v)
    assert sorted(tuple(r) for r in read_partitioned(spark, base).select("k", "v").collect()) == got


def test_a_batch_of_one_game_rewrites_one_bucket(spark, tmp_path):
    from courtside.operators.merge import current_partitions
    src, staged, ckpt, games = (str(tmp_path / n) for n in ("landing", "staged", "ckpt", "games"))
    os.makedirs(src)
    every = [row(f"{g:04}", team, 100 + team, T0, matchup) for g in range(1, 41)
             for team, matchup in ((1, "AAA vs. BBB"), (2, "BBB @ AAA"))]
    land(spark, every, src, "a")
    SU.run_game_build(spark, src, staged, games, ckpt)
    before = [current_partitions(spark, folder) for folder in (staged, games)]
    assert [len(parts) for parts in before] == [SU.BUCKETS] * 2
    land(spark, [row("0007", 1, 130, T0 + dt.timedelta(days=1))], src, "b")
    SU.run_game_build(spark, src, staged, games, ckpt)
    for folder, old in zip((staged, games), before, strict=True):
        new = current_partitions(spark, folder)
        assert new.keys() == old.keys() and sum(new[k] != old[k] for k in old) == 1
    scores = {r.game_id: r.home_score for r in SU.current_games(spark, games).collect()}
    assert scores == {g: 130 if g == 7 else 101 for g in range(1, 41)}
    with pytest.raises(ValueError, match="other buckets"):
        SU.upsert_partitioned(spark, staged, spark.createDataFrame(every[:1], SCHEMAS["team_game_logs"]),
                              ["GAME_ID", "TEAM_ID"], "PULLED_AT", "SEASON_YEAR")


def test_continuous_start_and_resume_by_the_run_once_job(spark, tmp_path):
    src = str(tmp_path / "landing")
    os.makedirs(src)
    staged, ckpt = str(tmp_path / "staged"), str(tmp_path / "ckpt")
    land(spark, [row("0001", 1, 100, T0)], src, "a")
    q = SU.start_log_upsert(spark, src, "team_game_logs", ["GAME_ID", "TEAM_ID"], staged, ckpt, interval="1 second")
    q.processAllAvailable()
    q.stop()
    land(spark, [row("0001", 1, 104, T0 + dt.timedelta(days=1)), row("0001", 2, 99, T0, "BBB @ AAA")], src, "b")
    SU.run_log_upsert(spark, src, "team_game_logs", ["GAME_ID", "TEAM_ID"], staged, ckpt)
    got = {(r.TEAM_ID, r.PTS) for r in SU.staged_log(spark, staged, "team_game_logs").collect()}
    assert got == {(1, 104), (2, 99)}


def test_a_merge_deals_many_rows_to_many_tasks(spark, monkeypatch):
    from courtside.operators import merge as M
    monkeypatch.setattr(M, "TASK_ROWS", 10)
    rows = spark.range(600).selectExpr("id % 300 k", "id at")
    merged = M.merge_latest(rows.where("at < 400"), rows.where("at >= 400"), ["k"], "at")
    assert merged.rdd.getNumPartitions() == 60
    assert sorted((r.k, r.at) for r in merged.collect()) == [(k, k + 300) for k in range(300)]
