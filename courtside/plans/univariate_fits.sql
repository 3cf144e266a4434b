-- Simple regression of Apps on each numeric column over distinct rows where both are present.
WITH d AS (SELECT DISTINCT * FROM colleges),
long AS (
  UNPIVOT (SELECT Apps::DOUBLE AS y, Accept::DOUBLE AS Accept, Enroll::DOUBLE AS Enroll,
                  Top10perc::DOUBLE AS Top10perc, Top25perc::DOUBLE AS Top25perc, F_Undergrad::DOUBLE AS F_Undergrad,
                  P_Undergrad::DOUBLE AS P_Undergrad, Outstate::DOUBLE AS Outstate, Room_Board::DOUBLE AS Room_Board,
                  Books::DOUBLE AS Books, Personal::DOUBLE AS Personal, PhD::DOUBLE AS PhD, Terminal::DOUBLE AS Terminal,
                  S_F_Ratio::DOUBLE AS S_F_Ratio, perc_alumni::DOUBLE AS perc_alumni, Expend::DOUBLE AS Expend,
                  Grad_Rate::DOUBLE AS Grad_Rate FROM d)
  ON COLUMNS(* EXCLUDE (y)) INTO NAME predictor VALUE x
)
SELECT predictor, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       coalesce(regr_r2(y, x), 0.0) AS r2, regr_count(y, x)::BIGINT AS n
FROM long WHERE y IS NOT NULL GROUP BY predictor ORDER BY r2 DESC, predictor
