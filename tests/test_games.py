"""Game reshaping: current rows, neutral-site repair, home/away pairing."""

import datetime as dt
import os

import pytest

from courtside.operators import games as G
from courtside.operators import ingest as I
from courtside.sources.extracts import SCHEMAS, read_extract

T0 = dt.datetime(2021, 1, 6, 12, 0)


def log_row(game, team, matchup, pts, minutes=48.0, pulled=T0, wl="W", ast=20):
    base = {f.name: None for f in SCHEMAS["team_game_logs"].fields}
    base.update(SEASON_YEAR="2020-21", TEAM_ID=team, GAME_ID=game, GAME_DATE="2021-01-05T00:00:00",
                MATCHUP=matchup, WL=wl, MIN=minutes, PTS=pts, AST=ast, SEASON_TYPE="Regular Season",
                PULLED_AT=pulled, FGM=30, FGA=60)
    return tuple(base[f.name] for f in SCHEMAS["team_game_logs"].fields)


def logs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["team_game_logs"])


def test_one_game_two_rows(spark):
    df = logs(spark, [log_row("001", 1, "AAA vs. BBB", 100), log_row("001", 2, "BBB @ AAA", 98)])
    out = G.game_rows(G.repaired_team_rows(df)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.game_id, r.home_team_id, r.away_team_id, r.home_score, r.away_score) == (1, 1, 2, 100, 98)
    assert r.overtime == 0 and r.neutral_site == 0 and r.minutes_played == 48


def test_neutral_site_repair_picks_lowest_team(spark):
    df = logs(spark, [log_row("g1", 10, "AAA vs. BBB", 90), log_row("g1", 20, "BBB @ AAA", 80),
                      log_row("g2", 40, "DDD @ CCC", 70), log_row("g2", 30, "CCC @ DDD", 75)])
    rep = {(r.GAME_ID, r.TEAM_ID): (r.IS_HOME, r.NEUTRAL_SITE) for r in G.repaired_team_rows(df).collect()}
    assert rep == {("g1", 10): (1, 0), ("g1", 20): (0, 0), ("g2", 30): (1, 1), ("g2", 40): (0, 1)}
    check = G.check_one_home(G.repaired_team_rows(df))
    assert (check.games, check.neutral_games, check.bad_games) == (2, 1, 0)


def test_one_row_game_gives_no_game_and_two_home_rows_are_rejected(spark):
    df = logs(spark, [log_row("g1", 1, "AAA vs. BBB", 90),
                      log_row("g2", 3, "CCC vs. DDD", 90), log_row("g2", 4, "DDD vs. CCC", 91)])
    rep = G.repaired_team_rows(df)
    games = {r.game_id for r in G.game_rows(rep).collect()}
    assert games == set()
    bad = {r.GAME_ID: (r.home_rows, r.away_rows) for r in G.games_without_one_home_and_away(rep).collect()}
    assert bad == {"g1": (1, 0), "g2": (2, 0)}
    with pytest.raises(G.HomeSideError):
        G.check_one_home(rep)


def test_latest_pull_wins_and_repeats_count_once(spark):
    later = T0 + dt.timedelta(days=3)
    df = logs(spark, [log_row("g1", 1, "AAA vs. BBB", 90, ast=10), log_row("g1", 1, "AAA vs. BBB", 90, ast=10),
                      log_row("g1", 1, "AAA vs. BBB", 90, pulled=later, ast=12),
                      log_row("g1", 2, "BBB @ AAA", 80)])
    staged = I.stage_log(df, ["GAME_ID", "TEAM_ID"], seasons=[2020])
    got = {(r.TEAM_ID, r.AST) for r in staged.collect()}
    assert got == {(1, 12), (2, 20)}
    assert I.stage_log(df, ["GAME_ID", "TEAM_ID"], seasons=[2019]).count() == 0


def test_staging_writes_by_season_and_reports(spark, sf0001, tmp_path):
    from courtside.plans import logs as L
    out = str(tmp_path / "staged")
    rep = L.stage_team_game_logs(spark, sf0001, out, seasons=[2020, 1990])
    assert rep["missing_seasons"] == ["1990-91"]
    written = spark.read.parquet(out)
    assert written.count() == rep["rows"] == L.ingest_team_game_logs(spark, sf0001, seasons=[2020]).count()
    assert any(p.startswith("SEASON_YEAR=") for p in os.listdir(out))
    roster = L.stage_rosters(spark, sf0001, str(tmp_path / "rosters"), seasons=["2023-24"])
    assert roster["dropped_incomplete"] > 0
    assert all(s == "2023-24" for s, _ in roster["teams_missing"])
    assert L.stage_team_info(spark, sf0001, str(tmp_path / "teams")) == 30
    rep = vars(G.check_one_home(G.repaired_team_rows(read_extract(spark, sf0001, "team_game_logs"))))
    assert rep["games"] > 0 and rep["neutral_games"] > 0


def test_inline_check_fails_the_job_for_two_home_rows(spark):
    from pyspark.errors import PySparkException
    ok = logs(spark, [log_row("7", 1, "AAA vs. BBB", 90), log_row("7", 2, "BBB @ AAA", 80)])
    assert G.enforce_one_home(G.repaired_team_rows(ok)).count() == 2
    bad = logs(spark, [log_row("8", 3, "CCC vs. DDD", 90), log_row("8", 4, "DDD vs. CCC", 91)])
    with pytest.raises(PySparkException):
        G.game_rows(G.enforce_one_home(G.repaired_team_rows(bad))).collect()


def test_player_log_staging(spark, sf0001, tmp_path):
    from courtside.plans import logs as L
    out = str(tmp_path / "players")
    rep = L.stage_player_game_logs(spark, sf0001, out, seasons=[2020], season_type=None)
    assert rep["rows"] == spark.read.parquet(out).count() == L.ingest_player_game_logs(
        spark, sf0001, seasons=[2020], season_type=None).count()
    assert rep["missing_seasons"] == []


def test_surrogate_ids_are_dense_above_stored_max_and_stable(spark, sf0001):
    from courtside.plans import logs as L
    a = {(r.GAME_ID, r.TEAM_ID): r.team_box_id for r in L.surrogate_keys(spark, sf0001, stored_max=100).collect()}
    b = {(r.GAME_ID, r.TEAM_ID): r.team_box_id for r in L.surrogate_keys(spark, sf0001, stored_max=100).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 101 + len(a)))


def test_traded_player_keeps_the_earlier_complete_row(spark):
    from courtside.operators import ingest as I
    cols = [f.name for f in SCHEMAS["team_rosters"].fields]

    def roster(team, pulled, school="U"):
        d = dict.fromkeys(cols, "x")
        d.update(TeamID=team, SEASON="2023-24", PLAYER="A B", PLAYER_ID=7, AGE=25.0, SCHOOL=school,
                 PULLED_AT=T0 + dt.timedelta(days=pulled))
        return tuple(d[c] for c in cols)

    info = spark.createDataFrame([(t, f"C{t}", f"N{t}", "T", "East", "Atl", "c", "s") for t in (1, 2, 3)],
                                 "TEAM_ID long, TEAM_CITY string, TEAM_NAME string, TEAM_ABBREVIATION string, "
                                 "TEAM_CONFERENCE string, TEAM_DIVISION string, TEAM_CODE string, TEAM_SLUG string")
    rows = spark.createDataFrame([roster(2, 0), roster(1, 0), roster(3, 1)], SCHEMAS["team_rosters"])
    got = I.roster_rows(rows, info).collect()
    assert [(r.TeamID, r.team_name) for r in got] == [(1, "C1 N1")]
    incomplete_first = spark.createDataFrame([roster(1, 0, None), roster(3, 1)], SCHEMAS["team_rosters"])
    assert [r.TeamID for r in I.roster_rows(incomplete_first, info).collect()] == [3]
