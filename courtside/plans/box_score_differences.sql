-- Counters in which a team's current row differs from the sum of its players' current rows.
WITH team AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY PULLED_AT DESC) AS rn
                 FROM team_game_logs) WHERE rn = 1
),
line AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY PULLED_AT DESC) AS rn
                 FROM player_game_logs) WHERE rn = 1
),
team_long AS (
  UNPIVOT (SELECT GAME_ID, TEAM_ID, FGM, FGA, FG3M, FG3A, FTM, FTA, OREB, DREB, REB, AST, TOV, STL, BLK, BLKA, PF, PFD, PTS
           FROM team) ON COLUMNS(* EXCLUDE (GAME_ID, TEAM_ID)) INTO NAME stat VALUE v
),
line_long AS (
  UNPIVOT (SELECT GAME_ID, TEAM_ID, PLAYER_ID, FGM, FGA, FG3M, FG3A, FTM, FTA, OREB, DREB, REB, AST, TOV, STL, BLK, BLKA, PF,
                  PFD, PTS FROM line) ON COLUMNS(* EXCLUDE (GAME_ID, TEAM_ID, PLAYER_ID)) INTO NAME stat VALUE v
),
lines AS (SELECT GAME_ID, TEAM_ID, count(*) AS n FROM line GROUP BY ALL),
summed AS (SELECT GAME_ID, TEAM_ID, stat, CAST(sum(v) AS BIGINT) AS v, count(*) AS n FROM line_long GROUP BY ALL)
SELECT t.GAME_ID, t.TEAM_ID, t.stat, t.v AS team_value, s.v AS player_total
FROM team_long t JOIN summed s USING (GAME_ID, TEAM_ID, stat) JOIN lines l USING (GAME_ID, TEAM_ID)
WHERE s.n = l.n AND s.v <> t.v
UNION ALL
SELECT coalesce(t.GAME_ID, l.GAME_ID), coalesce(t.TEAM_ID, l.TEAM_ID), 'rows',
       CAST(t.GAME_ID IS NOT NULL AS BIGINT), coalesce(l.n, 0)
FROM team t FULL JOIN lines l ON t.GAME_ID = l.GAME_ID AND t.TEAM_ID = l.TEAM_ID
WHERE t.GAME_ID IS NULL OR l.GAME_ID IS NULL
