-- Non-null child values with no parent row, per relation between the raw extracts.
SELECT 'team_game_logs.TEAM_ID -> team_info.TEAM_ID' AS relation, CAST(TEAM_ID AS VARCHAR) AS child_value, count(*) AS rows
FROM team_game_logs WHERE TEAM_ID IS NOT NULL AND TEAM_ID NOT IN (SELECT TEAM_ID FROM team_info WHERE TEAM_ID IS NOT NULL) GROUP BY TEAM_ID
UNION ALL
SELECT 'player_game_logs.TEAM_ID -> team_info.TEAM_ID', CAST(TEAM_ID AS VARCHAR), count(*)
FROM player_game_logs WHERE TEAM_ID IS NOT NULL AND TEAM_ID NOT IN (SELECT TEAM_ID FROM team_info WHERE TEAM_ID IS NOT NULL) GROUP BY TEAM_ID
UNION ALL
SELECT 'team_rosters.TeamID -> team_info.TEAM_ID', CAST(TeamID AS VARCHAR), count(*)
FROM team_rosters WHERE TeamID IS NOT NULL AND TeamID NOT IN (SELECT TEAM_ID FROM team_info WHERE TEAM_ID IS NOT NULL) GROUP BY TeamID
UNION ALL
SELECT 'player_index.TEAM_ID -> team_info.TEAM_ID', CAST(TEAM_ID AS VARCHAR), count(*)
FROM player_index WHERE TEAM_ID IS NOT NULL AND TEAM_ID NOT IN (SELECT TEAM_ID FROM team_info WHERE TEAM_ID IS NOT NULL) GROUP BY TEAM_ID
UNION ALL
SELECT 'player_game_logs.PLAYER_ID -> player_index.PERSON_ID', CAST(PLAYER_ID AS VARCHAR), count(*)
FROM player_game_logs WHERE PLAYER_ID IS NOT NULL AND PLAYER_ID NOT IN (SELECT PERSON_ID FROM player_index WHERE PERSON_ID IS NOT NULL) GROUP BY PLAYER_ID
UNION ALL
SELECT 'team_rosters.PLAYER_ID -> player_index.PERSON_ID', CAST(PLAYER_ID AS VARCHAR), count(*)
FROM team_rosters WHERE PLAYER_ID IS NOT NULL AND PLAYER_ID NOT IN (SELECT PERSON_ID FROM player_index WHERE PERSON_ID IS NOT NULL) GROUP BY PLAYER_ID
UNION ALL
SELECT 'player_game_logs.GAME_ID -> team_game_logs.GAME_ID', GAME_ID, count(*)
FROM player_game_logs WHERE GAME_ID IS NOT NULL AND GAME_ID NOT IN (SELECT GAME_ID FROM team_game_logs WHERE GAME_ID IS NOT NULL) GROUP BY GAME_ID
