-- Prepared players (first season after 2000) with no prepared draft row (draft year after 2000).
SELECT PERSON_ID AS player_id, PLAYER_FIRST_NAME AS first_name, PLAYER_LAST_NAME AS last_name,
       POSITION AS position, FROM_YEAR AS from_year
FROM player_index p
WHERE FROM_YEAR > 2000
  AND NOT EXISTS (SELECT 1 FROM player_index d WHERE d.PERSON_ID = p.PERSON_ID AND d.DRAFT_YEAR > 2000)
