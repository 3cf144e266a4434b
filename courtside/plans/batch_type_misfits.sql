-- Text longer than its declared length in the team and player batches, and decimals too wide for
-- decimal(5,3) percentages or decimal(5,2) minutes in the player box score batch.
WITH team AS (SELECT DISTINCT * FROM team_info),
player AS (SELECT * FROM player_index WHERE FROM_YEAR > 2000),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY PULLED_AT DESC) AS rn
    FROM player_game_logs) WHERE rn = 1
),
cells AS (
  SELECT 'team' AS table_name, c.column_name, CAST(TEAM_ID AS VARCHAR) AS key_value, c.value, c.lim
  FROM team, (VALUES ('team_name', 100), ('team_abbreviation', 10), ('team_city', 50), ('team_conference', 10),
                     ('team_division', 20), ('team_code', 50), ('team_slug', 50)) AS c0(column_name, lim),
       LATERAL (SELECT c0.column_name, c0.lim,
                CASE c0.column_name WHEN 'team_name' THEN TEAM_NAME WHEN 'team_abbreviation' THEN TEAM_ABBREVIATION
                  WHEN 'team_city' THEN TEAM_CITY WHEN 'team_conference' THEN TEAM_CONFERENCE
                  WHEN 'team_division' THEN TEAM_DIVISION WHEN 'team_code' THEN TEAM_CODE ELSE TEAM_SLUG END AS value) c
  UNION ALL
  SELECT 'player', c.column_name, CAST(PERSON_ID AS VARCHAR), c.value, c.lim
  FROM player, (VALUES ('first_name', 50), ('last_name', 50), ('position', 20), ('height', 10), ('weight', 10),
                       ('country', 50)) AS c0(column_name, lim),
       LATERAL (SELECT c0.column_name, c0.lim,
                CASE c0.column_name WHEN 'first_name' THEN PLAYER_FIRST_NAME WHEN 'last_name' THEN PLAYER_LAST_NAME
                  WHEN 'position' THEN POSITION WHEN 'height' THEN HEIGHT WHEN 'weight' THEN WEIGHT
                  ELSE COUNTRY END AS value) c
)
SELECT table_name, column_name, key_value, value, 'too_long' AS problem FROM cells WHERE length(value) > lim
UNION ALL
SELECT 'player_box_score', col, GAME_ID::BIGINT::VARCHAR || '|' || CAST(PLAYER_ID AS VARCHAR), CAST(v AS VARCHAR), 'overflow'
FROM (UNPIVOT (SELECT GAME_ID, PLAYER_ID, MIN AS min_played, FG_PCT AS fg_pct, FG3_PCT AS fg3_pct, FT_PCT AS ft_pct FROM cur)
      ON min_played, fg_pct, fg3_pct, ft_pct INTO NAME col VALUE v)
WHERE (col = 'min_played' AND abs(v) >= 1000) OR (col <> 'min_played' AND abs(v) >= 100)
