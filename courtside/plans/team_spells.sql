-- Every player's unbroken runs of games for one team.
WITH cur AS (
  SELECT PLAYER_ID AS player_id, TEAM_ID AS team_id, CAST(substr(GAME_DATE, 1, 10) AS DATE) AS day, CAST(GAME_ID AS BIGINT) AS game
  FROM (SELECT *, row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY PULLED_AT DESC) AS rn FROM player_game_logs)
  WHERE rn = 1
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY day, game)
            - row_number() OVER (PARTITION BY player_id, team_id ORDER BY day, game) AS run
  FROM cur
),
spells AS (
  SELECT player_id, team_id, min(day) AS first_game, max(day) AS last_game, count(*) AS games, min((day, game)) AS start
  FROM placed GROUP BY player_id, team_id, run
)
SELECT player_id, CAST(row_number() OVER (PARTITION BY player_id ORDER BY start) AS INTEGER) AS spell,
       team_id, first_game, last_game, games
FROM spells
