-- Current rows of games whose current rows have no home row.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY PULLED_AT DESC) AS rn
    FROM team_game_logs) WHERE rn = 1
),
flagged AS (
  SELECT *, CASE WHEN regexp_matches(MATCHUP, 'vs.') THEN 1 ELSE 0 END AS home0 FROM cur
)
SELECT GAME_ID, TEAM_ID, MATCHUP, PTS, PULLED_AT FROM flagged
WHERE GAME_ID IN (SELECT GAME_ID FROM flagged GROUP BY GAME_ID HAVING sum(home0) = 0)
