"""Preparing batches and loading them all-or-nothing into a warehouse folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.operators import loading as LD
from courtside.sources.extracts import SCHEMAS
from courtside.sources.warehouse import Warehouse


def players(spark, rows):
    base = [f.name for f in SCHEMAS["player_index"].fields]
    out = []
    for r in rows:
        d = dict.fromkeys(base)
        d.update(r)
        out.append(tuple(d[c] for c in base))
    return spark.createDataFrame(out, SCHEMAS["player_index"])


def teams(spark, ids):
    return spark.createDataFrame([(i, f"Team{i}", f"T{i}", "City", "East", "Atlantic", f"c{i}", f"s{i}")
                                  for i in ids], "team_id bigint, team_name string, team_abbreviation string, "
                                  "team_city string, team_conference string, team_division string, "
                                  "team_code string, team_slug string")


def test_year_bounds_are_strict_and_nulls_drop(spark):
    p = players(spark, [{"PERSON_ID": 1, "FROM_YEAR": 1995, "DRAFT_YEAR": 1998, "DRAFT_NUMBER": 5},
                        {"PERSON_ID": 2, "FROM_YEAR": 2002, "DRAFT_YEAR": 2003, "DRAFT_NUMBER": 35},
                        {"PERSON_ID": 3, "FROM_YEAR": 2010, "DRAFT_YEAR": 2011, "DRAFT_NUMBER": 12},
                        {"PERSON_ID": 4, "FROM_YEAR": 2000, "DRAFT_YEAR": None},
                        {"PERSON_ID": 5, "FROM_YEAR": None, "DRAFT_YEAR": 2010}])
    assert [r.player_id for r in LD.prepare_player(p, 2000, 2008).collect()] == [2]
    d = LD.prepare_draft(p, 2000, 2010).collect()
    assert [(r.player_id, r.draft_pick) for r in d] == [(2, 35)]
    assert len(LD.prepare_player(p, 2000, 2008).columns) == 8


def test_guarded_append_loads_skips_and_fails(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert LD.guarded_append(wh, "team", teams(spark, [1, 2, 3])).status == "loaded"
    again = LD.guarded_append(wh, "team", teams(spark, [3, 4]))
    assert (again.status, again.rows) == ("skipped", 0)
    assert wh.read("team").count() == 3
    long_name = teams(spark, [9]).withColumn("team_abbreviation", F.lit("X" * 11))
    assert LD.guarded_append(wh, "team", long_name).status == "failed"
    draft = spark.createDataFrame([(7, 2005, 1, 3, 1), (8, 2006, 2, 40, 99)],
                                  "player_id bigint, draft_year bigint, draft_round bigint, draft_pick bigint, "
                                  "team_id bigint")
    pl = spark.createDataFrame([(7, "A", "B", "G", "6-1", "200", "USA", 2004),
                                (8, "C", "D", "F", "6-8", "230", "USA", 2005)],
                               "player_id bigint, first_name string, last_name string, position string, "
                               "height string, weight string, country string, from_year bigint")
    assert LD.guarded_append(wh, "player", pl).status == "loaded"
    orphan = LD.guarded_append(wh, "draft", draft)
    assert orphan.status == "failed" and wh.read("draft").count() == 0
    ok = LD.guarded_append(wh, "draft", draft.where("team_id = 1"))
    assert ok.status == "loaded"
    first = wh.read("draft").first()
    assert first.draft_id == 1


def test_team_box_score_check_failure_writes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    LD.guarded_append(wh, "team", teams(spark, [1, 2]))
    game = spark.createDataFrame([(10, dt.date(2021, 1, 5), "2020-21", 48, 1, 2, 100, 98, 0, 0)],
                                 "game_id bigint, game_date date, season_year string, minutes_played int, "
                                 "home_team_id bigint, away_team_id bigint, home_score bigint, away_score bigint, "
                                 "overtime int, neutral_site int")
    assert LD.guarded_append(wh, "game", game).status == "loaded"
    cols = [f"{c}" for c in ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "tov",
                             "stl", "blk", "blka", "pf", "pfd", "pts"]]
    base = spark.range(1).select(F.lit(10).cast("bigint").alias("game_id"), F.lit(1).cast("bigint").alias("team_id"),
                                 F.lit(True).alias("is_home"), F.lit(True).alias("win"),
                                 *[F.lit(5).cast("bigint").alias(c) for c in cols],
                                 *[F.lit(0.5).cast("decimal(5,3)").alias(c) for c in ["fg_pct", "fg3_pct", "ft_pct"]])
    bad = base.withColumn("fgm", F.lit(9).cast("bigint"))
    assert LD.guarded_append(wh, "team_box_score", bad).status == "failed"
    assert wh.read("team_box_score").count() == 0
    assert LD.guarded_append(wh, "team_box_score", base).status == "loaded"


def test_warehouse_sql_with_named_parameters(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    LD.guarded_append(wh, "team", teams(spark, [1, 2, 3]))
    got = wh.sql("SELECT team_id FROM team WHERE team_id >= :lo ORDER BY team_id", {"lo": 2}).collect()
    assert [r.team_id for r in got] == [2, 3]
    assert {r.table_name: r.rows for r in wh.row_counts().collect()}["team"] == 3


def test_lifecycle_create_truncate_cascade_and_drop(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert wh.create_missing() == ["team", "player", "draft", "game", "team_box_score", "player_box_score"]
    LD.guarded_append(wh, "team", teams(spark, [1, 2]))
    assert wh.dependants("team") == ["draft", "game", "team_box_score", "player_box_score"]
    assert wh.truncate("team") == ["player_box_score", "team_box_score", "game", "draft", "team"]
    assert wh.read("team").count() == 0 and wh.exists("draft")
    with pytest.raises(ValueError, match="referred to by draft, player_box_score"):
        wh.drop(["player"])
    assert wh.drop(["player", "draft", "player_box_score"]) == ["player_box_score", "draft", "player"]
    assert not wh.exists("player") and wh.exists("team") and wh.drop(["player"]) == []


def test_overflow_and_too_long_values_are_reported(spark):
    import datetime as dt
    from courtside.sources.warehouse import SPECS
    names = [f.name for f in SCHEMAS["player_game_logs"].fields]

    def row(player, minutes, pct):
        d = dict.fromkeys(names)
        d.update(GAME_ID="0001", PLAYER_ID=player, TEAM_ID=1, MIN=minutes, FG_PCT=pct, PTS=3,
                 PULLED_AT=dt.datetime(2021, 1, 6))
        return tuple(d[n] for n in names)

    # made-up impossible values: 1200 minutes and a 150 percent shooting rate
    logs = spark.createDataFrame([row(1, 1200.0, 0.5), row(2, 30.0, 150.0), row(3, 30.0, None)],
                                 SCHEMAS["player_game_logs"])
    raw = LD.prepare_player_box_score(logs, raw=True).withColumn("player_box_id", F.lit(None).cast("bigint"))
    found = LD.type_violations(raw, SPECS["player_box_score"]).collect()
    got = {(r.column_name, r.key_value, r.problem) for r in found}
    assert got == {("min_played", "1|1", "overflow"), ("fg_pct", "1|2", "overflow")}
    long_name = teams(spark, [5]).withColumn("team_city", F.lit("C" * 51))
    rows = LD.type_violations(long_name, SPECS["team"]).collect()
    assert [(r.column_name, r.key_value, r.problem) for r in rows] == [("team_city", "5", "too_long")]


def test_values_that_overflow_their_type_are_not_stored_as_null(spark, tmp_path, sf0001):
    from courtside.sources.extracts import read_extract
    wh = Warehouse(spark, str(tmp_path / "overflow"))
    players = read_extract(spark, sf0001, "player_game_logs").limit(5).persist()
    teams_log = read_extract(spark, sf0001, "team_game_logs").limit(5).persist()
    no_parent = {"player_box_score": LD.prepare_player_box_score, "team_box_score": LD.prepare_team_box_score}
    for column, value, log, table in (("MIN", 1200.0, players, "player_box_score"),
                                      ("FG_PCT", 150.0, players, "player_box_score"),
                                      ("FT_PCT", 150.0, teams_log, "team_box_score")):
        bad = log.withColumn(column, F.lit(value))
        prepare = no_parent[table]
        result = LD.guarded_append(wh, table, prepare(bad), raw=prepare(bad, raw=True))
        assert result.status == "failed"
        assert "types=0" not in result.detail
        assert wh.read(table).count() == 0


def test_versions_tell_rows_apart_by_where_the_null_is(spark):
    from courtside.operators.quality import duplicate_keys
    df = spark.createDataFrame([(1, "x", None), (1, None, "x"), (1, None, "x")], "id long, a string, b string")
    row = duplicate_keys(df, ["id"], "t").first()
    assert (row.rows, row.versions) == (3, 2)
