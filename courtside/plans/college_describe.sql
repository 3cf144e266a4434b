-- Count, mean, sample deviation, min, interpolated quartiles and max of each numeric college column.
WITH long AS (
  UNPIVOT (SELECT Apps::DOUBLE AS Apps, Accept::DOUBLE AS Accept, Enroll::DOUBLE AS Enroll,
                  Top10perc::DOUBLE AS Top10perc, Top25perc::DOUBLE AS Top25perc, F_Undergrad::DOUBLE AS F_Undergrad,
                  P_Undergrad::DOUBLE AS P_Undergrad, Outstate::DOUBLE AS Outstate, Room_Board::DOUBLE AS Room_Board,
                  Books::DOUBLE AS Books, Personal::DOUBLE AS Personal, PhD::DOUBLE AS PhD, Terminal::DOUBLE AS Terminal,
                  S_F_Ratio::DOUBLE AS S_F_Ratio, perc_alumni::DOUBLE AS perc_alumni, Expend::DOUBLE AS Expend,
                  Grad_Rate::DOUBLE AS Grad_Rate FROM colleges)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name
