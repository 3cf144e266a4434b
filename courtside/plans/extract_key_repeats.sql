-- Natural-key values held by two or more rows, or with a null part, in each raw extract.
WITH k AS (
  SELECT 'team_info' AS table_name, coalesce(CAST(TEAM_ID AS VARCHAR), 'NULL') AS key_value,
         count(*) AS rows, count(DISTINCT t) AS versions, bool_or(TEAM_ID IS NULL) AS has_null
  FROM team_info t GROUP BY TEAM_ID
  UNION ALL
  SELECT 'player_index', coalesce(CAST(PERSON_ID AS VARCHAR), 'NULL'), count(*), count(DISTINCT t),
         bool_or(PERSON_ID IS NULL)
  FROM player_index t GROUP BY PERSON_ID
  UNION ALL
  SELECT 'team_rosters', concat_ws('|', coalesce(CAST(TeamID AS VARCHAR), 'NULL'), coalesce(SEASON, 'NULL'),
                                   coalesce(CAST(PLAYER_ID AS VARCHAR), 'NULL')),
         count(*), count(DISTINCT t), bool_or(TeamID IS NULL OR SEASON IS NULL OR PLAYER_ID IS NULL)
  FROM team_rosters t GROUP BY TeamID, SEASON, PLAYER_ID
  UNION ALL
  SELECT 'team_game_logs', concat_ws('|', coalesce(GAME_ID, 'NULL'), coalesce(CAST(TEAM_ID AS VARCHAR), 'NULL')),
         count(*), count(DISTINCT t), bool_or(GAME_ID IS NULL OR TEAM_ID IS NULL)
  FROM team_game_logs t GROUP BY GAME_ID, TEAM_ID
  UNION ALL
  SELECT 'player_game_logs', concat_ws('|', coalesce(GAME_ID, 'NULL'), coalesce(CAST(PLAYER_ID AS VARCHAR), 'NULL')),
         count(*), count(DISTINCT t), bool_or(GAME_ID IS NULL OR PLAYER_ID IS NULL)
  FROM player_game_logs t GROUP BY GAME_ID, PLAYER_ID
)
SELECT table_name, key_value, rows, versions FROM k WHERE rows > 1 OR has_null
