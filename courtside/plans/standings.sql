-- Regular-season record and conference rank of every listed team; game_rows is the game table.
WITH game AS (
  SELECT g.* FROM ({game_rows}) g
  WHERE (SELECT max_by(SEASON_TYPE, PULLED_AT) FROM team_game_logs t
         WHERE CAST(t.GAME_ID AS BIGINT) = g.game_id AND t.TEAM_ID = g.home_team_id) = 'Regular Season'
),
side AS (
  SELECT season_year, home_team_id AS team_id, home_score AS s, away_score AS o, neutral_site = 0 AS h, FALSE AS a FROM game
  UNION ALL
  SELECT season_year, away_team_id, away_score, home_score, FALSE, neutral_site = 0 FROM game
),
record AS (
  SELECT season_year, team_id, count(*) AS games, count(*) FILTER (s > o) AS wins, count(*) FILTER (s < o) AS losses,
         count(*) FILTER (s > o AND h) AS home_wins, count(*) FILTER (s > o AND a) AS away_wins,
         CAST(sum(s) AS BIGINT) AS points_for, CAST(sum(o) AS BIGINT) AS points_against
  FROM side GROUP BY ALL
),
team AS (SELECT DISTINCT TEAM_ID, TEAM_CITY || ' ' || TEAM_NAME AS team_name, TEAM_CONFERENCE AS conference FROM team_info),
share AS (SELECT r.*, team_name, conference, wins / games AS win_pct FROM record r JOIN team t ON r.team_id = t.TEAM_ID)
SELECT season_year, team_id, team_name, conference, games, wins, losses, home_wins, away_wins, points_for, points_against,
       win_pct, (SELECT 1 + count(*) FROM share b WHERE b.season_year = a.season_year AND b.conference = a.conference
                 AND b.win_pct > a.win_pct) AS conference_rank
FROM share a
