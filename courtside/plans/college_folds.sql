-- Five contiguous folds of distinct colleges in COLLEGE_ID order; the first n mod 5 folds get one extra row.
WITH d AS (SELECT DISTINCT COLLEGE_ID FROM colleges),
r AS (SELECT COLLEGE_ID, row_number() OVER (ORDER BY COLLEGE_ID) - 1 AS pos, count(*) OVER () AS n FROM d),
s AS (SELECT COLLEGE_ID, pos, n // 5 AS q, n % 5 AS r FROM r)
SELECT COLLEGE_ID,
       CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) ELSE r + (pos - r * (q + 1)) // q END AS INTEGER) AS fold
FROM s
