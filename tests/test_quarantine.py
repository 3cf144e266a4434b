"""Row-wise loading: what is stored, what is refused and why."""

import pytest
from pyspark.sql import functions as F

from courtside.plans import warehouse as W
from courtside.sources.extracts import read_extract
from courtside.sources.warehouse import LOAD_ORDER, Warehouse


@pytest.fixture(scope="module")
def filled(spark, sf0001, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("rows") / "warehouse"))
    refusals = W.load_with_quarantine(spark, sf0001, warehouse=wh).persist()
    return wh, refusals


def test_every_prepared_row_is_stored_or_refused(spark, sf0001, filled):
    wh, refusals = filled
    prepared = {"team": W.load_team, "player": W.load_player, "draft": W.load_draft,
                "team_box_score": W.load_team_box_score, "player_box_score": W.load_player_box_score}
    for name, prepare in prepared.items():
        rows = refusals.where(F.col("table_name") == name).select("key_value").distinct().count()
        assert wh.read(name).count() + rows == prepare(spark, sf0001).count(), name
        if rows:
            assert wh.refused(name).count() == rows
    assert refusals.count() == refusals.distinct().count()


def test_reasons(spark, sf0001, filled):
    wh, refusals = filled
    long_names = read_extract(spark, sf0001, "player_index").where(
        (F.length("PLAYER_LAST_NAME") > 50) & (F.col("FROM_YEAR") > 2000)).count()
    assert refusals.where("table_name = 'player' and problem = 'too_long'").count() == long_names
    for child, column, parent, key in (("draft", "player_id", "player", "player_id"),
                                       ("game", "home_team_id", "team", "team_id"),
                                       ("player_box_score", "game_id", "game", "game_id")):
        stored = wh.read(child).where(F.col(column).isNotNull())
        assert stored.join(wh.read(parent).withColumnRenamed(key, column), column, "left_anti").count() == 0
    uneven = {r.key_value for r in refusals.where("problem = 'sides'").collect()}
    assert uneven == {str(int(r.GAME_ID)) for r in W.G.games_without_one_home_and_away(
        W.G.repaired_team_rows(read_extract(spark, sf0001, "team_game_logs"))).collect()}
    assert refusals.where("table_name = 'game' and problem <> 'sides'").where(F.col("key_value").isin(uneven)).count() == 0


def test_parameters_are_only_data(spark, sf0001, filled):
    wh, _ = filled
    every = wh.sql(W.POSITION_SCORERS, {"position": "G", "season_year": "2023-24"})
    expected = (wh.read("player").where("position = 'G'").join(wh.read("player_box_score"), "player_id")
                .join(wh.read("game").where("season_year = '2023-24'"), "game_id"))
    assert every.agg(F.sum("games")).first()[0] == (expected.count() or None)
    assert wh.sql(W.POSITION_SCORERS, {"position": "G' OR '1'='1", "season_year": "2023-24"}).count() == 0
    with pytest.raises(Exception, match="season_year"):
        wh.sql(W.POSITION_SCORERS, {"position": "G"}).count()


def test_lifecycle_report(spark, sf0001):
    rows = {r.table_name: r for r in W.table_lifecycle(spark, sf0001, "player").collect()}
    assert [rows[n].create_order for n in LOAD_ORDER] == [1, 2, 3, 4, 5, 6]
    assert {n for n in LOAD_ORDER if rows[n].truncate_order is None} == {"team", "game", "team_box_score"}
    assert [rows[n].truncate_order for n in ("player_box_score", "draft", "player")] == [1, 2, 3]
    for row in rows.values():
        assert row.rows_after == (row.rows_before if row.truncate_order is None else 0)
        assert row.rows_before > 0


def test_conform_names_missing_columns(spark, sf0001, tmp_path):
    got = W.conform_to_table(spark, sf0001)
    assert got.columns[:4] == ["game_id", "player_id", "team_id", "min_played"]
    assert got.count() == read_extract(spark, sf0001, "player_game_logs").count()
    with pytest.raises(ValueError, match="PLAYER_ID.*MIN"):
        W.conform_to_table(spark, sf0001, source="team_info")
