-- Current team log rows breaking a team box score check, one row per broken rule.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY PULLED_AT DESC) AS rn
    FROM team_game_logs) WHERE rn = 1
)
  SELECT GAME_ID, TEAM_ID, 'fgm_nonneg' AS rule FROM cur WHERE FGM < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'fga_nonneg' AS rule FROM cur WHERE FGA < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'fg3m_nonneg' AS rule FROM cur WHERE FG3M < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'fg3a_nonneg' AS rule FROM cur WHERE FG3A < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'ftm_nonneg' AS rule FROM cur WHERE FTM < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'fta_nonneg' AS rule FROM cur WHERE FTA < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'oreb_nonneg' AS rule FROM cur WHERE OREB < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'dreb_nonneg' AS rule FROM cur WHERE DREB < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'reb_nonneg' AS rule FROM cur WHERE REB < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'ast_nonneg' AS rule FROM cur WHERE AST < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'tov_nonneg' AS rule FROM cur WHERE TOV < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'stl_nonneg' AS rule FROM cur WHERE STL < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'blk_nonneg' AS rule FROM cur WHERE BLK < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'blka_nonneg' AS rule FROM cur WHERE BLKA < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'pf_nonneg' AS rule FROM cur WHERE PF < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'pfd_nonneg' AS rule FROM cur WHERE PFD < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'pts_nonneg' AS rule FROM cur WHERE PTS < 0 UNION ALL
  SELECT GAME_ID, TEAM_ID, 'fgm_le_fga' FROM cur WHERE FGM > FGA UNION ALL
  SELECT GAME_ID, TEAM_ID, 'fg3m_le_fg3a' FROM cur WHERE FG3M > FG3A UNION ALL
  SELECT GAME_ID, TEAM_ID, 'ftm_le_fta' FROM cur WHERE FTM > FTA
