"""Stored warehouses: later runs, changes at the same time, broken writes, environments."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from courtside.operators import loading as LD
from courtside.plans import warehouse as W
from courtside.sources import manifest
from courtside.sources.warehouse import LOAD_ORDER, ConcurrentChange, Warehouse
from test_loading import teams


def ids(wh):
    return sorted(r.team_id for r in wh.read("team").collect())


def test_a_later_run_can_read_empty_and_drop(spark, tmp_path):
    root = str(tmp_path / "wh")
    LD.guarded_append(Warehouse(spark, root), "team", teams(spark, [1, 2]))
    later = Warehouse(spark.newSession(), root)
    assert ids(later) == [1, 2]
    before = later.read("team")
    assert later.truncate("team")[-1] == "team" and ids(later) == []
    assert before.count() == 2  # a reader keeps the state that it started from
    assert LD.guarded_append(Warehouse(spark, root), "team", teams(spark, [2, 3])).status == "loaded"
    assert later.drop(LOAD_ORDER)[-1] == "team" and not Warehouse(spark, root).exists("team")
    assert Warehouse(spark, root).create_missing() == LOAD_ORDER


def test_of_two_loads_of_one_batch_one_is_skipped(spark, tmp_path):
    root = str(tmp_path / "wh")
    load = lambda _: LD.guarded_append(Warehouse(spark, root), "team", teams(spark, range(1, 40)))
    with ThreadPoolExecutor(3) as pool:
        results = list(pool.map(load, range(3)))
    assert sorted(r.status for r in results) == ["loaded", "skipped", "skipped"]
    assert ids(Warehouse(spark, root)) == list(range(1, 40))


def test_loads_of_different_rows_at_once_are_both_kept(spark, tmp_path):
    root = str(tmp_path / "wh")
    load = lambda k: LD.guarded_append(Warehouse(spark, root), "team", teams(spark, range(10 * k, 10 * k + 5)))
    with ThreadPoolExecutor(3) as pool:
        assert {r.status for r in pool.map(load, range(3))} == {"loaded"}
    assert len(ids(Warehouse(spark, root))) == 15


def test_a_parent_emptied_meanwhile_fails_the_load(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    LD.guarded_append(wh, "team", teams(spark, [1, 2]))
    game = spark.sql("SELECT 10L game_id, date'2021-01-05' game_date, '2020-21' season_year, 48 minutes_played, "
                     "1L home_team_id, 2L away_team_id, 100L home_score, 98L away_score, 0 overtime, 0 neutral_site")
    validate, times = LD.check_failures, []

    def interrupted(batch, spec):
        times.append(spec.name)
        if len(times) == 1:  # between validation and append, another run empties the parent
            Warehouse(spark, wh.root).truncate("team", cascade=False)
        return validate(batch, spec)

    monkeypatch.setattr(LD, "check_failures", interrupted)
    result = LD.guarded_append(wh, "game", game)
    assert (result.status, len(times)) == ("failed", 2) and "references=2" in result.detail
    assert wh.read("game").count() == 0


def test_a_broken_write_leaves_no_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append("team", teams(spark, [1]))
    number = manifest.read_state(spark, wh.root).number
    broken = teams(spark, range(100)).withColumn("team_name", F.when(F.col("team_id") == 77, F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        wh.append("team", broken)
    with pytest.raises(KeyError), wh.change() as draft:
        draft.append("team", teams(spark, [5]))
        assert ids(draft) == [1, 5] and ids(wh) == [1]
        raise KeyError
    assert ids(wh) == [1] and manifest.read_state(spark, wh.root).number == number


def test_conflicting_changes_are_refused_and_others_merged(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_missing()
    with wh.change() as draft:
        draft.append("team", teams(spark, [1]))
        Warehouse(spark, wh.root).truncate("player_box_score")  # already empty, so nothing to disagree about
    assert ids(wh) == [1]
    with pytest.raises(ConcurrentChange, match="team"), wh.change() as draft:
        draft.read("team")
        draft.drop(["player_box_score"])
        Warehouse(spark, wh.root).append("team", teams(spark, [2]))
    assert ids(wh) == [1, 2]


def test_unused_folders_are_listed_for_their_owner(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append("team", teams(spark, [1]))
    wh.truncate("team")
    wh.append("team", teams(spark, [2]))
    assert wh.unused_folders() == []  # none is a day old
    unused = wh.unused_folders(hours=-1)
    assert len(unused) == 1 and os.path.isdir(unused[0]) and ids(wh) == [2]
    assert wh.unused_folders(states=5, hours=-1) == []


@pytest.mark.parametrize("action", ["truncate", "reset"])
def test_reset_leaves_the_other_environment_alone(spark, tmp_path, action):
    root = str(tmp_path / "all")
    for name, rows in (("prod", [1, 2, 3]), ("test", [1, 2])):
        LD.guarded_append(W.environment(spark, root, name), "team", teams(spark, rows))
    report = {(r.environment, r.table_name): (r.rows_before, r.rows_after)
              for r in W.reset_warehouse(spark, root, action, "test").collect()}
    assert len(report) == 12 and report["test", "team"] == (2, 0) and report["prod", "team"] == (3, 3)
    assert all(W.environment(spark, root, "test").exists(name) for name in LOAD_ORDER)
    again = W.reset_warehouse(spark, root, action).collect()
    assert {(r.environment, r.rows_before) for r in again if r.table_name == "team"} == {("prod", 3), ("test", 0)}
    assert {r.rows_after for r in again} == {0}
    with pytest.raises(ValueError, match="staging"):
        W.reset_warehouse(spark, root, action, "staging")
