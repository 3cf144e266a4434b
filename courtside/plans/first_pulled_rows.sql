-- The first five raw team log rows in pull order.
SELECT PULLED_AT, GAME_ID, TEAM_ID, MATCHUP, PTS FROM team_game_logs
ORDER BY PULLED_AT, GAME_ID, TEAM_ID LIMIT 5
