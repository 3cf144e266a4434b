"""Jobs against their reference SQL on the given tables, including the odd copy."""

import pytest
from courtside.plans import admissions as A
from courtside.plans import colleges as CO
from courtside.plans import logs as L
from courtside.plans import profiling as P
from courtside.plans import seasons as S
from courtside.plans import warehouse as W

CASES = [
    (L.ingest_team_game_logs, "staged_team_log"),
    (L.ingest_player_game_logs, "staged_player_log"),
    (L.ingest_team_info, "team_info_rows"),
    (L.ingest_rosters, "roster_rows"),
    (L.fix_neutral_site_home, "neutral_site_repair"),
    (L.neutral_site_rows, "neutral_site_rows"),
    (L.one_home_per_game, "games_without_one_home"),
    (W.load_game, "game_rows"),
    (L.head_rows, "first_pulled_rows"),
    (L.check_violations, "team_box_rule_violations"),
    (L.log_summary, "log_counts"),
    (W.key_violations, "extract_key_repeats"),
    (W.foreign_key_violations, "extract_orphans"),
    (W.load_team, "prepared_team"),
    (W.load_player, "prepared_player"),
    (W.undrafted_players, "undrafted"),
    (W.enforce_types, "batch_type_misfits"),
    (S.season_standings, "standings"),
    (S.player_season_stats, "player_totals"),
    (S.pregame_features, "form_before_games"),
    (S.reconcile_box_scores, "box_score_differences"),
    (S.player_team_history, "team_spells"),
    (S.draft_review, "draft_surplus"),
    (P.describe, "college_describe"),
    (P.histogram, "college_histogram"),
    (P.box_stats, "college_box_stats"),
    (P.pearson_corr, "college_correlations"),
    (P.column_profile, "player_log_profile"),
    (A.class_counts, "class_counts"),
    (A.group_tail_split, "applicant_tail_split"),
    (CO.one_hot, "private_indicators"),
    (CO.kfold_assign, "college_folds"),
    (CO.univariate_screen, "univariate_fits"),
    (CO.standardize, "college_zscores"),
    (CO.fitted_curve, "single_predictor_fits"),
]


def test_csv_round_trip_and_union(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F
    from courtside.sources.extracts import conform, read_extract, union_batches, write_csv_extract
    logs = read_extract(spark, sf0001, "team_game_logs")
    path = str(tmp_path / "csv")
    write_csv_extract(logs, path, partition_by=None)
    staged = L.stage_from_csv(spark, path, season_type=None)
    exp = L.ingest_team_game_logs(spark, sf0001, season_type=None).toPandas()
    from compare import assert_same_rows
    assert_same_rows(staged, exp, rel=0, abs_tol=0)
    a = logs.select("GAME_ID", "TEAM_ID").limit(3)
    b = logs.select("GAME_ID", "PTS").limit(2)
    u = union_batches([a, b])
    assert u.count() == 5 and set(u.columns) == {"GAME_ID", "TEAM_ID", "PTS"}
    c = conform(logs, [("TEAM_ID", "team_id"), ("PTS", "pts")])
    assert c.columns == ["team_id", "pts"]
    import pytest
    with pytest.raises(ValueError):
        conform(logs, [("NOPE", "x")])
    assert c.where(F.col("pts").isNull()).count() == 0


def test_approx_log_summary_is_within_tolerance(spark, sf0001):
    exact = {r.table_name: r for r in L.log_summary(spark, sf0001).collect()}
    for r in L.approx_log_summary(spark, sf0001).collect():
        e = exact[r.table_name]
        assert r.rows == e.rows
        for c in ("games", "teams", "players"):
            if e[c] is None:
                assert r[c] is None
            elif e[c] < 1000:
                assert r[c] == e[c]
            else:
                assert abs(r[c] - e[c]) <= 0.05 * e[c]
