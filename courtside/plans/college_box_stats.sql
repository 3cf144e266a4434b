-- Quartiles, whiskers within 1.5 IQR and outlier counts of Apps per Private value.
WITH v AS (SELECT Private, Apps::DOUBLE AS value FROM colleges WHERE Private IS NOT NULL AND Apps IS NOT NULL),
q AS (SELECT Private, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY Private),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(value) FROM v WHERE v.Private = q.Private AND value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             (SELECT max(value) FROM v WHERE v.Private = q.Private AND value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q)
SELECT w.Private, w.n, w.q1, w.median, w.q3, w.iqr, w.lower_whisker, w.upper_whisker,
       (SELECT count(*) FROM v WHERE v.Private = w.Private AND (value < w.lower_whisker OR value > w.upper_whisker)) AS outliers
FROM w
