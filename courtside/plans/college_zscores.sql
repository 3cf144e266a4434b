-- z-scores of every numeric predictor of every distinct college, with means and population
-- deviations of the training rows (all but the ceil(0.3 n) highest COLLEGE_ID).
WITH d AS (SELECT DISTINCT * FROM colleges),
r AS (SELECT *, row_number() OVER (ORDER BY COLLEGE_ID DESC) AS pos, count(*) OVER () AS n FROM d),
train AS (SELECT * FROM r WHERE pos > ceil(0.3 * n)),
s AS (SELECT avg(Accept) AS m_Accept, CASE WHEN coalesce(stddev_pop(Accept), 0) = 0 THEN 1.0 ELSE stddev_pop(Accept) END AS s_Accept, avg(Enroll) AS m_Enroll, CASE WHEN coalesce(stddev_pop(Enroll), 0) = 0 THEN 1.0 ELSE stddev_pop(Enroll) END AS s_Enroll, avg(Top10perc) AS m_Top10perc, CASE WHEN coalesce(stddev_pop(Top10perc), 0) = 0 THEN 1.0 ELSE stddev_pop(Top10perc) END AS s_Top10perc, avg(Top25perc) AS m_Top25perc, CASE WHEN coalesce(stddev_pop(Top25perc), 0) = 0 THEN 1.0 ELSE stddev_pop(Top25perc) END AS s_Top25perc, avg(F_Undergrad) AS m_F_Undergrad, CASE WHEN coalesce(stddev_pop(F_Undergrad), 0) = 0 THEN 1.0 ELSE stddev_pop(F_Undergrad) END AS s_F_Undergrad, avg(P_Undergrad) AS m_P_Undergrad, CASE WHEN coalesce(stddev_pop(P_Undergrad), 0) = 0 THEN 1.0 ELSE stddev_pop(P_Undergrad) END AS s_P_Undergrad, avg(Outstate) AS m_Outstate, CASE WHEN coalesce(stddev_pop(Outstate), 0) = 0 THEN 1.0 ELSE stddev_pop(Outstate) END AS s_Outstate, avg(Room_Board) AS m_Room_Board, CASE WHEN coalesce(stddev_pop(Room_Board), 0) = 0 THEN 1.0 ELSE stddev_pop(Room_Board) END AS s_Room_Board, avg(Books) AS m_Books, CASE WHEN coalesce(stddev_pop(Books), 0) = 0 THEN 1.0 ELSE stddev_pop(Books) END AS s_Books, avg(Personal) AS m_Personal, CASE WHEN coalesce(stddev_pop(Personal), 0) = 0 THEN 1.0 ELSE stddev_pop(Personal) END AS s_Personal, avg(PhD) AS m_PhD, CASE WHEN coalesce(stddev_pop(PhD), 0) = 0 THEN 1.0 ELSE stddev_pop(PhD) END AS s_PhD, avg(Terminal) AS m_Terminal, CASE WHEN coalesce(stddev_pop(Terminal), 0) = 0 THEN 1.0 ELSE stddev_pop(Terminal) END AS s_Terminal, avg(S_F_Ratio) AS m_S_F_Ratio, CASE WHEN coalesce(stddev_pop(S_F_Ratio), 0) = 0 THEN 1.0 ELSE stddev_pop(S_F_Ratio) END AS s_S_F_Ratio, avg(perc_alumni) AS m_perc_alumni, CASE WHEN coalesce(stddev_pop(perc_alumni), 0) = 0 THEN 1.0 ELSE stddev_pop(perc_alumni) END AS s_perc_alumni, avg(Expend) AS m_Expend, CASE WHEN coalesce(stddev_pop(Expend), 0) = 0 THEN 1.0 ELSE stddev_pop(Expend) END AS s_Expend, avg(Grad_Rate) AS m_Grad_Rate, CASE WHEN coalesce(stddev_pop(Grad_Rate), 0) = 0 THEN 1.0 ELSE stddev_pop(Grad_Rate) END AS s_Grad_Rate FROM train),
z AS (SELECT d.COLLEGE_ID, (d.Accept - s.m_Accept) / s.s_Accept AS Accept, (d.Enroll - s.m_Enroll) / s.s_Enroll AS Enroll, (d.Top10perc - s.m_Top10perc) / s.s_Top10perc AS Top10perc, (d.Top25perc - s.m_Top25perc) / s.s_Top25perc AS Top25perc, (d.F_Undergrad - s.m_F_Undergrad) / s.s_F_Undergrad AS F_Undergrad, (d.P_Undergrad - s.m_P_Undergrad) / s.s_P_Undergrad AS P_Undergrad, (d.Outstate - s.m_Outstate) / s.s_Outstate AS Outstate, (d.Room_Board - s.m_Room_Board) / s.s_Room_Board AS Room_Board, (d.Books - s.m_Books) / s.s_Books AS Books, (d.Personal - s.m_Personal) / s.s_Personal AS Personal, (d.PhD - s.m_PhD) / s.s_PhD AS PhD, (d.Terminal - s.m_Terminal) / s.s_Terminal AS Terminal, (d.S_F_Ratio - s.m_S_F_Ratio) / s.s_S_F_Ratio AS S_F_Ratio, (d.perc_alumni - s.m_perc_alumni) / s.s_perc_alumni AS perc_alumni, (d.Expend - s.m_Expend) / s.s_Expend AS Expend, (d.Grad_Rate - s.m_Grad_Rate) / s.s_Grad_Rate AS Grad_Rate FROM d, s)
SELECT COLLEGE_ID, column_name, z FROM z UNPIVOT INCLUDE NULLS (z FOR column_name IN (Accept, Enroll, Top10perc, Top25perc, F_Undergrad, P_Undergrad, Outstate, Room_Board, Books, Personal, PhD, Terminal, S_F_Ratio, perc_alumni, Expend, Grad_Rate))
