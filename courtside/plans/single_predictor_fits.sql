-- Actual, fitted and residual values of each single-predictor regression of Apps, ordered along the predictor.
WITH d AS (SELECT DISTINCT * FROM colleges),
long AS (
  UNPIVOT (SELECT COLLEGE_ID, Apps::DOUBLE AS y, Accept::DOUBLE AS Accept, Enroll::DOUBLE AS Enroll, Top10perc::DOUBLE AS Top10perc, Top25perc::DOUBLE AS Top25perc, F_Undergrad::DOUBLE AS F_Undergrad, P_Undergrad::DOUBLE AS P_Undergrad, Outstate::DOUBLE AS Outstate, Room_Board::DOUBLE AS Room_Board, Books::DOUBLE AS Books, Personal::DOUBLE AS Personal, PhD::DOUBLE AS PhD, Terminal::DOUBLE AS Terminal, S_F_Ratio::DOUBLE AS S_F_Ratio, perc_alumni::DOUBLE AS perc_alumni, Expend::DOUBLE AS Expend, Grad_Rate::DOUBLE AS Grad_Rate FROM d)
  ON COLUMNS(* EXCLUDE (COLLEGE_ID, y)) INTO NAME predictor VALUE x
),
fit AS (SELECT predictor, coalesce(regr_intercept(y, x), avg(y)) AS b0, coalesce(regr_slope(y, x), 0.0) AS b1
        FROM long WHERE y IS NOT NULL GROUP BY predictor)
SELECT l.predictor, l.COLLEGE_ID, l.x, l.y AS actual, f.b0 + f.b1 * l.x AS fitted, l.y - (f.b0 + f.b1 * l.x) AS residual
FROM long l JOIN fit f USING (predictor)
WHERE l.y IS NOT NULL
ORDER BY l.predictor, l.x, l.COLLEGE_ID
