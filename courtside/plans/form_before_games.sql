-- Every game with both teams' record on strictly earlier dates of the season; game_rows is the game table.
WITH game AS ({game_rows}),
side AS (
  SELECT season_year, game_date, home_team_id AS team_id, home_score - away_score AS m FROM game
  UNION ALL SELECT season_year, game_date, away_team_id, away_score - home_score FROM game
),
form AS (
  SELECT g.game_id, t.team_id, count(s.m) AS n, avg(CASE WHEN s.m > 0 THEN 1.0 WHEN s.m IS NOT NULL THEN 0.0 END) AS w,
         avg(s.m) AS m, CAST(g.game_date - max(s.game_date) AS INTEGER) AS d
  FROM game g CROSS JOIN LATERAL (SELECT unnest([g.home_team_id, g.away_team_id]) AS team_id) t
  LEFT JOIN side s ON s.season_year = g.season_year AND s.team_id = t.team_id AND s.game_date < g.game_date
  GROUP BY g.game_id, t.team_id, g.game_date
)
SELECT g.game_id, g.game_date, g.season_year, g.home_team_id, g.away_team_id, g.neutral_site,
       CAST(g.home_score > g.away_score AS INTEGER) AS home_win,
       h.n AS home_prior_games, h.w AS home_win_pct, h.m AS home_margin, h.d AS home_rest_days,
       a.n AS away_prior_games, a.w AS away_win_pct, a.m AS away_margin, a.d AS away_rest_days
FROM game g JOIN form h ON h.game_id = g.game_id AND h.team_id = g.home_team_id
JOIN form a ON a.game_id = g.game_id AND a.team_id = g.away_team_id
