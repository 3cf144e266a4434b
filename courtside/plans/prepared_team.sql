-- The team batch: distinct team rows with lower-cased column names.
SELECT DISTINCT TEAM_ID AS team_id, TEAM_NAME AS team_name, TEAM_ABBREVIATION AS team_abbreviation,
       TEAM_CITY AS team_city, TEAM_CONFERENCE AS team_conference, TEAM_DIVISION AS team_division,
       TEAM_CODE AS team_code, TEAM_SLUG AS team_slug
FROM team_info
