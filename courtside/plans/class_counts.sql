-- Raw applicant rows per non-null class, largest class first.
SELECT "Group", count(*) AS rows FROM applicants WHERE "Group" IS NOT NULL
GROUP BY "Group" ORDER BY rows DESC, "Group"
