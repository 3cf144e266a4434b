-- Twenty equal-width bins of Apps over [min, max], last bin closed, empty bins kept.
WITH r AS (SELECT min(Apps)::DOUBLE AS lo0, max(Apps)::DOUBLE AS hi0 FROM colleges),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
w AS (SELECT lo, hi, (hi - lo) / 20 AS w FROM b),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 21)),
g AS (SELECT floor((c.Apps - w.lo) / w.w)::INTEGER + 1 AS guess, c.Apps::DOUBLE AS x, w.lo, w.w
      FROM colleges c, w WHERE c.Apps IS NOT NULL),
f AS (SELECT least(greatest(CASE WHEN x < lo + (guess - 1) * w THEN guess - 1
                                 WHEN x >= lo + guess * w THEN guess + 1 ELSE guess END, 1), 20) AS bin FROM g),
cnt AS (SELECT bin, count(*) AS rows FROM f GROUP BY bin)
SELECT bins.bin, w.lo + (bins.bin - 1) * w.w AS bin_lower, w.lo + bins.bin * w.w AS bin_upper,
       coalesce(cnt.rows, 0)::BIGINT AS rows
FROM bins CROSS JOIN w LEFT JOIN cnt USING (bin) ORDER BY bins.bin
