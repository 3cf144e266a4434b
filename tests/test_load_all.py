"""load_all end to end on small made-up extracts: a clean load, a repeated run, a failing table."""

import datetime as dt
import os

import pytest
from courtside.plans import warehouse as W
from courtside.sources.extracts import SCHEMAS
from courtside.sources.warehouse import Warehouse

T0 = dt.datetime(2021, 1, 6)


def rows_of(table, items):
    names = [f.name for f in SCHEMAS[table].fields]
    out = []
    for it in items:
        d = dict.fromkeys(names)
        d.update(it)
        out.append(tuple(d[n] for n in names))
    return out


def write_extracts(spark, folder, orphan=False):
    teams = [{"TEAM_ID": t, "TEAM_CITY": f"City{t}", "TEAM_NAME": f"Name{t}", "TEAM_ABBREVIATION": f"T{t}",
              "TEAM_CONFERENCE": "East", "TEAM_DIVISION": "Atlantic", "TEAM_CODE": f"c{t}", "TEAM_SLUG": f"s{t}"}
             for t in (1, 2)] * 2
    players = [{"PERSON_ID": p, "PLAYER_LAST_NAME": f"L{p}", "PLAYER_FIRST_NAME": f"F{p} ", "TEAM_ID": 1 + p % 2,
                "POSITION": "G", "HEIGHT": "6-5", "WEIGHT": "200", "COUNTRY": "USA", "DRAFT_YEAR": 2005,
                "DRAFT_ROUND": 1, "DRAFT_NUMBER": p, "FROM_YEAR": 2006, "TO_YEAR": 2010} for p in (10, 11)]
    stats = {"FGM": 30, "FGA": 60, "FG_PCT": 0.5, "FG3M": 5, "FG3A": 10, "FG3_PCT": 0.5, "FTM": 10, "FTA": 12,
             "FT_PCT": 0.833, "OREB": 5, "DREB": 20, "REB": 25, "AST": 20, "TOV": 10, "STL": 5, "BLK": 3, "BLKA": 2,
             "PF": 15, "PFD": 14}
    base = {"SEASON_YEAR": "2020-21", "GAME_ID": "0022000001", "GAME_DATE": "2021-01-05T00:00:00",
            "SEASON_TYPE": "Regular Season", "PULLED_AT": T0, "MIN": 48.0, **stats}
    away_team = 3 if orphan else 2
    team_logs = [{**base, "TEAM_ID": 1, "MATCHUP": "T1 vs. T2", "WL": "W", "PTS": 100},
                 {**base, "TEAM_ID": away_team, "MATCHUP": "T2 @ T1", "WL": "L", "PTS": 90}]
    player_logs = [{**base, "PLAYER_ID": 10, "TEAM_ID": 1, "MATCHUP": "T1 vs. T2", "WL": "W", "PTS": 20,
                    "MIN": 30.25, "PLUS_MINUS": 5},
                   {**base, "PLAYER_ID": 11, "TEAM_ID": 2, "MATCHUP": "T2 @ T1", "WL": "L", "PTS": 18,
                    "MIN": 31.0, "PLUS_MINUS": -5}]
    for table, items in (("team_info", teams), ("player_index", players), ("team_game_logs", team_logs),
                         ("player_game_logs", player_logs)):
        spark.createDataFrame(rows_of(table, items), SCHEMAS[table]).write.parquet(
            os.path.join(folder, f"{table}.parquet"))


def test_clean_load_then_repeat_skips(spark, tmp_path):
    src = str(tmp_path / "extracts")
    write_extracts(spark, src)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = {r.table_name: (r.status, r.rows) for r in W.run_load_all(spark, src, wh)}
    assert first == {"team": ("loaded", 2), "player": ("loaded", 2), "draft": ("loaded", 2),
                     "game": ("loaded", 1), "team_box_score": ("loaded", 2), "player_box_score": ("loaded", 2)}
    second = {r.table_name: (r.status, r.rows) for r in W.run_load_all(spark, src, wh)}
    assert set(second.values()) == {("skipped", 0)}
    counts = {r.table_name: r.rows for r in wh.row_counts().collect()}
    assert counts == {"draft": 2, "game": 1, "player": 2, "player_box_score": 2, "team": 2, "team_box_score": 2}
    box = wh.read("player_box_score").orderBy("player_id").first()
    assert str(box.min_played) == "30.25" and box.plus_minus == 5


def test_orphan_reference_fails_and_stops(spark, tmp_path):
    src = str(tmp_path / "extracts")
    write_extracts(spark, src, orphan=True)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    res = {r.table_name: r.status for r in W.run_load_all(spark, src, wh)}
    assert res == {"team": "loaded", "player": "loaded", "draft": "loaded", "game": "failed",
                   "team_box_score": "not_run", "player_box_score": "not_run"}
    assert wh.read("game").count() == 0
    assert W.main([src, str(tmp_path / "wh2")]) == 1


def test_counts_and_summary_agree_with_the_load(spark, sf0001):
    status = {r.table_name: (r.status, r.rows) for r in W.load_all(spark, sf0001).collect()}
    counts = [(r.table_name, r.rows) for r in W.table_row_counts(spark, sf0001).collect()]
    assert [t for t, _ in counts] == sorted(status)
    assert dict(counts) == {t: (rows if st == "loaded" else 0) for t, (st, rows) in status.items()}
    summary = W.warehouse_summary(spark, sf0001).toPandas()
    for table, part in summary.groupby("table_name"):
        assert list(part.ordinal) == list(range(1, len(part) + 1))
        assert set(part.table_rows) == {dict(counts)[table]}
    first = summary[summary.ordinal == 1].set_index("table_name").column_name.to_dict()
    assert first["draft"] == "draft_id" and first["player_box_score"] == "player_box_id"


def test_single_table_loads_write_their_batch(spark, sf0001, tmp_path):
    from courtside.plans import warehouse as W
    from courtside.sources.warehouse import Warehouse
    wh = Warehouse(spark, str(tmp_path / "one-by-one"))
    team = W.load_team(spark, sf0001, warehouse=wh)
    assert wh.read("team").count() == team.count() == 30
    player = W.load_player(spark, sf0001, warehouse=wh)  # some last names are too long: nothing is written
    assert player.count() > 0 and wh.read("player").count() == 0
    with pytest.raises(W.LoadFailed, match="player: types="):
        W.load_player(spark, sf0001, warehouse=wh, strict=True)


def test_single_table_loads_store_clean_batches_after_their_parents(spark, tmp_path):
    src = str(tmp_path / "extracts")
    write_extracts(spark, src)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(W.LoadFailed, match="draft: .*references=4"):
        W.load_draft(spark, src, warehouse=wh, strict=True)
    for load, name, rows in ((W.load_team, "team", 2), (W.load_player, "player", 2), (W.load_draft, "draft", 2),
                             (W.load_game, "game", 1), (W.load_team_box_score, "team_box_score", 2),
                             (W.load_player_box_score, "player_box_score", 2)):
        assert load(spark, src, warehouse=wh, strict=True).count() == wh.read(name).count() == rows
    assert sorted(r.draft_id for r in wh.read("draft").collect()) == [1, 2]


def test_ingest_jobs_write_what_they_return(spark, sf0001, tmp_path):
    from courtside.plans import logs as L
    for name, job in (("team", L.ingest_team_game_logs), ("player", L.ingest_player_game_logs),
                      ("info", L.ingest_team_info), ("rosters", L.ingest_rosters)):
        out = str(tmp_path / name)
        got = job(spark, sf0001, out_dir=out)
        assert got.count() == spark.read.parquet(out).count() > 0
