-- Current player log row per key in regular-season games, date parsed, W and IS_HOME added.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY PULLED_AT DESC) AS rn
    FROM player_game_logs WHERE SEASON_TYPE = 'Regular Season') WHERE rn = 1
)
SELECT SEASON_YEAR,
       PLAYER_ID,
       PLAYER_NAME,
       TEAM_ID,
       TEAM_ABBREVIATION,
       TEAM_NAME,
       GAME_ID,
       CAST(substr(GAME_DATE, 1, 10) AS DATE) AS GAME_DATE,
       MATCHUP,
       WL,
       MIN,
       FGM,
       FGA,
       FG_PCT,
       FG3M,
       FG3A,
       FG3_PCT,
       FTM,
       FTA,
       FT_PCT,
       OREB,
       DREB,
       REB,
       AST,
       TOV,
       STL,
       BLK,
       BLKA,
       PF,
       PFD,
       PTS,
       PLUS_MINUS,
       SEASON_TYPE,
       PULLED_AT,
       CAST(CASE WHEN WL IS NOT DISTINCT FROM 'W' THEN 1 ELSE 0 END AS INTEGER) AS W,
       CAST(CASE WHEN regexp_matches(MATCHUP, 'vs.') THEN 1 ELSE 0 END AS INTEGER) AS IS_HOME
FROM cur
