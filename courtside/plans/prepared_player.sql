-- The player batch: players whose first season is strictly after 2000.
SELECT PERSON_ID AS player_id, PLAYER_FIRST_NAME AS first_name, PLAYER_LAST_NAME AS last_name,
       POSITION AS position, HEIGHT AS height, WEIGHT AS weight, COUNTRY AS country, FROM_YEAR AS from_year
FROM player_index WHERE FROM_YEAR > 2000
