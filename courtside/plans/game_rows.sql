-- One game row per (home, away) pair after current-row selection and the neutral-site repair.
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
SELECT CAST(h.GAME_ID AS BIGINT) AS game_id,
       CAST(substr(h.GAME_DATE, 1, 10) AS DATE) AS game_date,
       h.SEASON_YEAR AS season_year,
       CAST(round_even(h.MIN, 0) AS INTEGER) AS minutes_played,
       h.TEAM_ID AS home_team_id, a.TEAM_ID AS away_team_id,
       h.PTS AS home_score, a.PTS AS away_score,
       CAST(greatest(floor((round_even(h.MIN, 0) - 48) / 5), 0) AS INTEGER) AS overtime,
       h.NEUTRAL_SITE AS neutral_site
FROM rep h JOIN rep a ON h.GAME_ID = a.GAME_ID AND h.IS_HOME = 1 AND a.IS_HOME = 0
