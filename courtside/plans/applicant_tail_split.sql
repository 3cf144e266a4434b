-- Per class, the four distinct applicants with the highest APP_ID are test, the rest train.
WITH d AS (SELECT DISTINCT * FROM applicants),
r AS (SELECT APP_ID, "Group", row_number() OVER (PARTITION BY "Group" ORDER BY APP_ID DESC) AS rn FROM d)
SELECT APP_ID, "Group", CASE WHEN rn <= 4 THEN 'test' ELSE 'train' END AS split FROM r
