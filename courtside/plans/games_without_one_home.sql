-- Games whose repaired rows are not exactly one home and one away row.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY PULLED_AT DESC) AS rn
    FROM team_game_logs) WHERE rn = 1
),
flagged AS (
  SELECT *, CASE WHEN regexp_matches(MATCHUP, 'vs.') THEN 1 ELSE 0 END AS home0 FROM cur
),
per_game AS (
  SELECT GAME_ID, sum(home0) AS homes, min(TEAM_ID) AS lowest FROM flagged GROUP BY GAME_ID
),
rep AS (
  SELECT f.*,
         CAST(CASE WHEN g.homes = 0 THEN (f.TEAM_ID = g.lowest)::INT ELSE f.home0 END AS INTEGER) AS IS_HOME,
         CAST(CASE WHEN g.homes = 0 THEN 1 ELSE 0 END AS INTEGER) AS NEUTRAL_SITE
  FROM flagged f JOIN per_game g USING (GAME_ID)
)
SELECT GAME_ID, CAST(sum(IS_HOME) AS BIGINT) AS home_rows, CAST(sum(1 - IS_HOME) AS BIGINT) AS away_rows,
       CAST(max(NEUTRAL_SITE) AS INTEGER) AS neutral_site
FROM rep GROUP BY GAME_ID
HAVING sum(IS_HOME) <> 1 OR sum(1 - IS_HOME) <> 1
