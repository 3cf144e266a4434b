-- One indicator column per Private level for every raw college row.
SELECT COLLEGE_ID,
       CASE WHEN Private = 'No' THEN 1.0 ELSE 0.0 END AS Private_No,
       CASE WHEN Private = 'Yes' THEN 1.0 ELSE 0.0 END AS Private_Yes
FROM colleges
