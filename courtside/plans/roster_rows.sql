-- One complete roster row per (season, player), first by pull time then team id, with the team name.
WITH teams AS (
  SELECT DISTINCT TEAM_ID AS TeamID, concat_ws(' ', TEAM_CITY, TEAM_NAME) AS team_name FROM team_info
),
complete AS (
  SELECT r.TeamID, r.SEASON, r.LeagueID, r.PLAYER, r.NICKNAME, r.PLAYER_SLUG, r.NUM, r.POSITION, r.HEIGHT,
         r.WEIGHT, r.BIRTH_DATE, r.AGE, r.EXP, r.SCHOOL, r.PLAYER_ID, t.team_name, r.PULLED_AT
  FROM team_rosters r LEFT JOIN teams t USING (TeamID)
  WHERE r.TeamID IS NOT NULL AND r.SEASON IS NOT NULL AND r.LeagueID IS NOT NULL AND r.PLAYER IS NOT NULL
    AND r.NICKNAME IS NOT NULL AND r.PLAYER_SLUG IS NOT NULL AND r.NUM IS NOT NULL AND r.POSITION IS NOT NULL
    AND r.HEIGHT IS NOT NULL AND r.WEIGHT IS NOT NULL AND r.BIRTH_DATE IS NOT NULL AND r.AGE IS NOT NULL
    AND r.EXP IS NOT NULL AND r.SCHOOL IS NOT NULL AND r.PLAYER_ID IS NOT NULL AND t.team_name IS NOT NULL
)
SELECT * EXCLUDE (rn, PULLED_AT) FROM (
  SELECT *, row_number() OVER (PARTITION BY SEASON, PLAYER_ID ORDER BY PULLED_AT, TeamID) AS rn FROM complete
) WHERE rn = 1
