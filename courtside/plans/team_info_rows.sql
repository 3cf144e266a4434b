-- One row per team from the per-season team extract.
SELECT DISTINCT TEAM_ID, TEAM_CITY, TEAM_NAME, TEAM_ABBREVIATION, TEAM_CONFERENCE, TEAM_DIVISION,
       TEAM_CODE, TEAM_SLUG
FROM team_info
