-- Regular-season totals, averages and shooting shares per player and season, and over the career.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY PULLED_AT DESC) AS rn
    FROM player_game_logs) WHERE rn = 1 AND SEASON_TYPE = 'Regular Season'
),
total AS (
  SELECT PLAYER_ID AS player_id, CASE WHEN grouping(SEASON_YEAR) = 1 THEN 'career' ELSE SEASON_YEAR END AS season,
         count(DISTINCT TEAM_ID) AS teams, count(*) AS games, sum(MIN) AS minutes, CAST(sum(PTS) AS BIGINT) AS pts,
         CAST(sum(REB) AS BIGINT) AS reb, CAST(sum(AST) AS BIGINT) AS ast,
         sum(FGM) FILTER (FGA IS NOT NULL) / nullif(sum(FGA) FILTER (FGM IS NOT NULL), 0) AS fg_pct,
         sum(FG3M) FILTER (FG3A IS NOT NULL) / nullif(sum(FG3A) FILTER (FG3M IS NOT NULL), 0) AS fg3_pct,
         sum(FTM) FILTER (FTA IS NOT NULL) / nullif(sum(FTA) FILTER (FTM IS NOT NULL), 0) AS ft_pct
  FROM cur GROUP BY GROUPING SETS ((PLAYER_ID, SEASON_YEAR), (PLAYER_ID))
)
SELECT player_id, season, PLAYER_FIRST_NAME AS first_name, PLAYER_LAST_NAME AS last_name, teams, games, minutes, pts, reb, ast,
       pts / games AS pts_per_game, reb / games AS reb_per_game, ast / games AS ast_per_game, fg_pct, fg3_pct, ft_pct
FROM total LEFT JOIN player_index ON player_id = PERSON_ID
