-- Rows and distinct games, teams and players of each raw game log.
SELECT 'team_game_logs' AS table_name, count(*) AS rows, count(DISTINCT GAME_ID) AS games,
       count(DISTINCT TEAM_ID) AS teams, CAST(NULL AS BIGINT) AS players
FROM team_game_logs
UNION ALL
SELECT 'player_game_logs', count(*), count(DISTINCT GAME_ID), count(DISTINCT TEAM_ID), count(DISTINCT PLAYER_ID)
FROM player_game_logs
