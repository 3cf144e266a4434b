-- Type, null count and exact distinct count of every player game log column, in column order.
SELECT 'SEASON_YEAR' AS column_name, 'string' AS data_type, 1 AS ordinal, count(*) FILTER (WHERE "SEASON_YEAR" IS NULL) AS nulls, count(DISTINCT "SEASON_YEAR") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'PLAYER_ID' AS column_name, 'bigint' AS data_type, 2 AS ordinal, count(*) FILTER (WHERE "PLAYER_ID" IS NULL) AS nulls, count(DISTINCT "PLAYER_ID") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'PLAYER_NAME' AS column_name, 'string' AS data_type, 3 AS ordinal, count(*) FILTER (WHERE "PLAYER_NAME" IS NULL) AS nulls, count(DISTINCT "PLAYER_NAME") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'TEAM_ID' AS column_name, 'bigint' AS data_type, 4 AS ordinal, count(*) FILTER (WHERE "TEAM_ID" IS NULL) AS nulls, count(DISTINCT "TEAM_ID") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'TEAM_ABBREVIATION' AS column_name, 'string' AS data_type, 5 AS ordinal, count(*) FILTER (WHERE "TEAM_ABBREVIATION" IS NULL) AS nulls, count(DISTINCT "TEAM_ABBREVIATION") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'TEAM_NAME' AS column_name, 'string' AS data_type, 6 AS ordinal, count(*) FILTER (WHERE "TEAM_NAME" IS NULL) AS nulls, count(DISTINCT "TEAM_NAME") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'GAME_ID' AS column_name, 'string' AS data_type, 7 AS ordinal, count(*) FILTER (WHERE "GAME_ID" IS NULL) AS nulls, count(DISTINCT "GAME_ID") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'GAME_DATE' AS column_name, 'string' AS data_type, 8 AS ordinal, count(*) FILTER (WHERE "GAME_DATE" IS NULL) AS nulls, count(DISTINCT "GAME_DATE") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'MATCHUP' AS column_name, 'string' AS data_type, 9 AS ordinal, count(*) FILTER (WHERE "MATCHUP" IS NULL) AS nulls, count(DISTINCT "MATCHUP") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'WL' AS column_name, 'string' AS data_type, 10 AS ordinal, count(*) FILTER (WHERE "WL" IS NULL) AS nulls, count(DISTINCT "WL") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'MIN' AS column_name, 'double' AS data_type, 11 AS ordinal, count(*) FILTER (WHERE "MIN" IS NULL) AS nulls, count(DISTINCT "MIN") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'FGM' AS column_name, 'bigint' AS data_type, 12 AS ordinal, count(*) FILTER (WHERE "FGM" IS NULL) AS nulls, count(DISTINCT "FGM") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'FGA' AS column_name, 'bigint' AS data_type, 13 AS ordinal, count(*) FILTER (WHERE "FGA" IS NULL) AS nulls, count(DISTINCT "FGA") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'FG_PCT' AS column_name, 'double' AS data_type, 14 AS ordinal, count(*) FILTER (WHERE "FG_PCT" IS NULL) AS nulls, count(DISTINCT "FG_PCT") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'FG3M' AS column_name, 'bigint' AS data_type, 15 AS ordinal, count(*) FILTER (WHERE "FG3M" IS NULL) AS nulls, count(DISTINCT "FG3M") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'FG3A' AS column_name, 'bigint' AS data_type, 16 AS ordinal, count(*) FILTER (WHERE "FG3A" IS NULL) AS nulls, count(DISTINCT "FG3A") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'FG3_PCT' AS column_name, 'double' AS data_type, 17 AS ordinal, count(*) FILTER (WHERE "FG3_PCT" IS NULL) AS nulls, count(DISTINCT "FG3_PCT") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'FTM' AS column_name, 'bigint' AS data_type, 18 AS ordinal, count(*) FILTER (WHERE "FTM" IS NULL) AS nulls, count(DISTINCT "FTM") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'FTA' AS column_name, 'bigint' AS data_type, 19 AS ordinal, count(*) FILTER (WHERE "FTA" IS NULL) AS nulls, count(DISTINCT "FTA") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'FT_PCT' AS column_name, 'double' AS data_type, 20 AS ordinal, count(*) FILTER (WHERE "FT_PCT" IS NULL) AS nulls, count(DISTINCT "FT_PCT") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'OREB' AS column_name, 'bigint' AS data_type, 21 AS ordinal, count(*) FILTER (WHERE "OREB" IS NULL) AS nulls, count(DISTINCT "OREB") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'DREB' AS column_name, 'bigint' AS data_type, 22 AS ordinal, count(*) FILTER (WHERE "DREB" IS NULL) AS nulls, count(DISTINCT "DREB") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'REB' AS column_name, 'bigint' AS data_type, 23 AS ordinal, count(*) FILTER (WHERE "REB" IS NULL) AS nulls, count(DISTINCT "REB") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'AST' AS column_name, 'bigint' AS data_type, 24 AS ordinal, count(*) FILTER (WHERE "AST" IS NULL) AS nulls, count(DISTINCT "AST") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'TOV' AS column_name, 'bigint' AS data_type, 25 AS ordinal, count(*) FILTER (WHERE "TOV" IS NULL) AS nulls, count(DISTINCT "TOV") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'STL' AS column_name, 'bigint' AS data_type, 26 AS ordinal, count(*) FILTER (WHERE "STL" IS NULL) AS nulls, count(DISTINCT "STL") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'BLK' AS column_name, 'bigint' AS data_type, 27 AS ordinal, count(*) FILTER (WHERE "BLK" IS NULL) AS nulls, count(DISTINCT "BLK") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'BLKA' AS column_name, 'bigint' AS data_type, 28 AS ordinal, count(*) FILTER (WHERE "BLKA" IS NULL) AS nulls, count(DISTINCT "BLKA") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'PF' AS column_name, 'bigint' AS data_type, 29 AS ordinal, count(*) FILTER (WHERE "PF" IS NULL) AS nulls, count(DISTINCT "PF") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'PFD' AS column_name, 'bigint' AS data_type, 30 AS ordinal, count(*) FILTER (WHERE "PFD" IS NULL) AS nulls, count(DISTINCT "PFD") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'PTS' AS column_name, 'bigint' AS data_type, 31 AS ordinal, count(*) FILTER (WHERE "PTS" IS NULL) AS nulls, count(DISTINCT "PTS") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'PLUS_MINUS' AS column_name, 'bigint' AS data_type, 32 AS ordinal, count(*) FILTER (WHERE "PLUS_MINUS" IS NULL) AS nulls, count(DISTINCT "PLUS_MINUS") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'SEASON_TYPE' AS column_name, 'string' AS data_type, 33 AS ordinal, count(*) FILTER (WHERE "SEASON_TYPE" IS NULL) AS nulls, count(DISTINCT "SEASON_TYPE") AS distinct_values FROM player_game_logs
UNION ALL
SELECT 'PULLED_AT' AS column_name, 'timestamp_ntz' AS data_type, 34 AS ordinal, count(*) FILTER (WHERE "PULLED_AT" IS NULL) AS nulls, count(DISTINCT "PULLED_AT") AS distinct_values FROM player_game_logs
