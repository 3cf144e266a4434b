-- Draft position against career points, compared pair by pair within each draft year.
WITH career AS (
  SELECT PLAYER_ID AS player_id, count(*) AS games, CAST(sum(PTS) AS BIGINT) AS pts
  FROM (SELECT *, row_number() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY PULLED_AT DESC) AS rn FROM player_game_logs)
  WHERE rn = 1 AND SEASON_TYPE = 'Regular Season' GROUP BY PLAYER_ID
),
drafted AS (
  SELECT PERSON_ID AS player_id, DRAFT_YEAR AS draft_year, DRAFT_NUMBER AS draft_pick,
         coalesce(games, 0) AS games, coalesce(pts, 0) AS pts
  FROM player_index LEFT JOIN career ON PERSON_ID = player_id
  WHERE DRAFT_YEAR > 2000 AND DRAFT_NUMBER IS NOT NULL
),
ranked AS (
  SELECT *, (SELECT 1 + count(*) FROM drafted o WHERE o.draft_year = d.draft_year AND o.draft_pick < d.draft_pick) AS pick_rank,
         (SELECT 1 + count(*) FROM drafted o WHERE o.draft_year = d.draft_year AND o.pts > d.pts) AS pts_rank
  FROM drafted d
)
SELECT player_id, draft_year, draft_pick, games, pts, CAST(pick_rank AS INTEGER) AS pick_rank,
       CAST(pts_rank AS INTEGER) AS pts_rank, CAST(pick_rank - pts_rank AS INTEGER) AS surplus
FROM ranked
