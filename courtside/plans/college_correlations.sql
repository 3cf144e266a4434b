-- Pearson correlation of every ordered pair of numeric college columns over rows where both are present.
  SELECT 'Apps' AS col_a, 'Apps' AS col_b, CASE WHEN count(Apps + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Apps END) > 0 THEN 1.0 END AS corr, count(Apps + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Accept' AS col_b, CASE WHEN count(Apps + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Accept END) > 0 THEN corr(Apps, Accept) END AS corr, count(Apps + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Apps + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Enroll END) > 0 THEN corr(Apps, Enroll) END AS corr, count(Apps + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Apps + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Top10perc END) > 0 THEN corr(Apps, Top10perc) END AS corr, count(Apps + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Apps + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Top25perc END) > 0 THEN corr(Apps, Top25perc) END AS corr, count(Apps + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Apps + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Apps, F_Undergrad) END AS corr, count(Apps + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Apps + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Apps, P_Undergrad) END AS corr, count(Apps + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Apps + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Outstate END) > 0 THEN corr(Apps, Outstate) END AS corr, count(Apps + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Apps + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Room_Board END) > 0 THEN corr(Apps, Room_Board) END AS corr, count(Apps + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Books' AS col_b, CASE WHEN count(Apps + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Books END) > 0 THEN corr(Apps, Books) END AS corr, count(Apps + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Personal' AS col_b, CASE WHEN count(Apps + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Personal END) > 0 THEN corr(Apps, Personal) END AS corr, count(Apps + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'PhD' AS col_b, CASE WHEN count(Apps + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN PhD END) > 0 THEN corr(Apps, PhD) END AS corr, count(Apps + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Apps + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Terminal END) > 0 THEN corr(Apps, Terminal) END AS corr, count(Apps + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Apps + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Apps, S_F_Ratio) END AS corr, count(Apps + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Apps + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Apps, perc_alumni) END AS corr, count(Apps + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Expend' AS col_b, CASE WHEN count(Apps + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Expend END) > 0 THEN corr(Apps, Expend) END AS corr, count(Apps + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Apps' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Apps + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Apps END) > 0 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Apps, Grad_Rate) END AS corr, count(Apps + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Apps' AS col_b, CASE WHEN count(Accept + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Apps END) > 0 THEN corr(Accept, Apps) END AS corr, count(Accept + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Accept' AS col_b, CASE WHEN count(Accept + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Accept END) > 0 THEN 1.0 END AS corr, count(Accept + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Accept + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Enroll END) > 0 THEN corr(Accept, Enroll) END AS corr, count(Accept + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Accept + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Top10perc END) > 0 THEN corr(Accept, Top10perc) END AS corr, count(Accept + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Accept + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Top25perc END) > 0 THEN corr(Accept, Top25perc) END AS corr, count(Accept + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Accept + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Accept, F_Undergrad) END AS corr, count(Accept + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Accept + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Accept, P_Undergrad) END AS corr, count(Accept + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Accept + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Outstate END) > 0 THEN corr(Accept, Outstate) END AS corr, count(Accept + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Accept + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Room_Board END) > 0 THEN corr(Accept, Room_Board) END AS corr, count(Accept + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Books' AS col_b, CASE WHEN count(Accept + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Books END) > 0 THEN corr(Accept, Books) END AS corr, count(Accept + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Personal' AS col_b, CASE WHEN count(Accept + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Personal END) > 0 THEN corr(Accept, Personal) END AS corr, count(Accept + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'PhD' AS col_b, CASE WHEN count(Accept + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN PhD END) > 0 THEN corr(Accept, PhD) END AS corr, count(Accept + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Accept + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Terminal END) > 0 THEN corr(Accept, Terminal) END AS corr, count(Accept + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Accept + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Accept, S_F_Ratio) END AS corr, count(Accept + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Accept + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Accept, perc_alumni) END AS corr, count(Accept + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Expend' AS col_b, CASE WHEN count(Accept + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Expend END) > 0 THEN corr(Accept, Expend) END AS corr, count(Accept + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Accept' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Accept + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Accept END) > 0 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Accept, Grad_Rate) END AS corr, count(Accept + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Apps' AS col_b, CASE WHEN count(Enroll + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Apps END) > 0 THEN corr(Enroll, Apps) END AS corr, count(Enroll + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Accept' AS col_b, CASE WHEN count(Enroll + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Accept END) > 0 THEN corr(Enroll, Accept) END AS corr, count(Enroll + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Enroll + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Enroll END) > 0 THEN 1.0 END AS corr, count(Enroll + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Enroll + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Top10perc END) > 0 THEN corr(Enroll, Top10perc) END AS corr, count(Enroll + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Enroll + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Top25perc END) > 0 THEN corr(Enroll, Top25perc) END AS corr, count(Enroll + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Enroll + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Enroll, F_Undergrad) END AS corr, count(Enroll + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Enroll + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Enroll, P_Undergrad) END AS corr, count(Enroll + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Enroll + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Outstate END) > 0 THEN corr(Enroll, Outstate) END AS corr, count(Enroll + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Enroll + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Room_Board END) > 0 THEN corr(Enroll, Room_Board) END AS corr, count(Enroll + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Books' AS col_b, CASE WHEN count(Enroll + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Books END) > 0 THEN corr(Enroll, Books) END AS corr, count(Enroll + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Personal' AS col_b, CASE WHEN count(Enroll + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Personal END) > 0 THEN corr(Enroll, Personal) END AS corr, count(Enroll + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'PhD' AS col_b, CASE WHEN count(Enroll + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN PhD END) > 0 THEN corr(Enroll, PhD) END AS corr, count(Enroll + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Enroll + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Terminal END) > 0 THEN corr(Enroll, Terminal) END AS corr, count(Enroll + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Enroll + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Enroll, S_F_Ratio) END AS corr, count(Enroll + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Enroll + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Enroll, perc_alumni) END AS corr, count(Enroll + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Expend' AS col_b, CASE WHEN count(Enroll + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Expend END) > 0 THEN corr(Enroll, Expend) END AS corr, count(Enroll + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Enroll' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Enroll + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Enroll END) > 0 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Enroll, Grad_Rate) END AS corr, count(Enroll + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Apps' AS col_b, CASE WHEN count(Top10perc + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Apps END) > 0 THEN corr(Top10perc, Apps) END AS corr, count(Top10perc + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Accept' AS col_b, CASE WHEN count(Top10perc + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Accept END) > 0 THEN corr(Top10perc, Accept) END AS corr, count(Top10perc + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Top10perc + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Enroll END) > 0 THEN corr(Top10perc, Enroll) END AS corr, count(Top10perc + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Top10perc + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Top10perc END) > 0 THEN 1.0 END AS corr, count(Top10perc + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Top10perc + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Top25perc END) > 0 THEN corr(Top10perc, Top25perc) END AS corr, count(Top10perc + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Top10perc + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Top10perc, F_Undergrad) END AS corr, count(Top10perc + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Top10perc + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Top10perc, P_Undergrad) END AS corr, count(Top10perc + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Top10perc + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Outstate END) > 0 THEN corr(Top10perc, Outstate) END AS corr, count(Top10perc + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Top10perc + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Room_Board END) > 0 THEN corr(Top10perc, Room_Board) END AS corr, count(Top10perc + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Books' AS col_b, CASE WHEN count(Top10perc + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Books END) > 0 THEN corr(Top10perc, Books) END AS corr, count(Top10perc + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Personal' AS col_b, CASE WHEN count(Top10perc + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Personal END) > 0 THEN corr(Top10perc, Personal) END AS corr, count(Top10perc + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'PhD' AS col_b, CASE WHEN count(Top10perc + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN PhD END) > 0 THEN corr(Top10perc, PhD) END AS corr, count(Top10perc + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Top10perc + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Terminal END) > 0 THEN corr(Top10perc, Terminal) END AS corr, count(Top10perc + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Top10perc + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Top10perc, S_F_Ratio) END AS corr, count(Top10perc + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Top10perc + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Top10perc, perc_alumni) END AS corr, count(Top10perc + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Expend' AS col_b, CASE WHEN count(Top10perc + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Expend END) > 0 THEN corr(Top10perc, Expend) END AS corr, count(Top10perc + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top10perc' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Top10perc + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Top10perc END) > 0 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Top10perc, Grad_Rate) END AS corr, count(Top10perc + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Apps' AS col_b, CASE WHEN count(Top25perc + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Apps END) > 0 THEN corr(Top25perc, Apps) END AS corr, count(Top25perc + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Accept' AS col_b, CASE WHEN count(Top25perc + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Accept END) > 0 THEN corr(Top25perc, Accept) END AS corr, count(Top25perc + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Top25perc + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Enroll END) > 0 THEN corr(Top25perc, Enroll) END AS corr, count(Top25perc + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Top25perc + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Top10perc END) > 0 THEN corr(Top25perc, Top10perc) END AS corr, count(Top25perc + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Top25perc + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Top25perc END) > 0 THEN 1.0 END AS corr, count(Top25perc + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Top25perc + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Top25perc, F_Undergrad) END AS corr, count(Top25perc + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Top25perc + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Top25perc, P_Undergrad) END AS corr, count(Top25perc + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Top25perc + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Outstate END) > 0 THEN corr(Top25perc, Outstate) END AS corr, count(Top25perc + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Top25perc + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Room_Board END) > 0 THEN corr(Top25perc, Room_Board) END AS corr, count(Top25perc + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Books' AS col_b, CASE WHEN count(Top25perc + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Books END) > 0 THEN corr(Top25perc, Books) END AS corr, count(Top25perc + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Personal' AS col_b, CASE WHEN count(Top25perc + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Personal END) > 0 THEN corr(Top25perc, Personal) END AS corr, count(Top25perc + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'PhD' AS col_b, CASE WHEN count(Top25perc + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN PhD END) > 0 THEN corr(Top25perc, PhD) END AS corr, count(Top25perc + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Top25perc + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Terminal END) > 0 THEN corr(Top25perc, Terminal) END AS corr, count(Top25perc + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Top25perc + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Top25perc, S_F_Ratio) END AS corr, count(Top25perc + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Top25perc + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Top25perc, perc_alumni) END AS corr, count(Top25perc + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Expend' AS col_b, CASE WHEN count(Top25perc + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Expend END) > 0 THEN corr(Top25perc, Expend) END AS corr, count(Top25perc + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Top25perc' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Top25perc + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Top25perc END) > 0 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Top25perc, Grad_Rate) END AS corr, count(Top25perc + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Apps' AS col_b, CASE WHEN count(F_Undergrad + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Apps END) > 0 THEN corr(F_Undergrad, Apps) END AS corr, count(F_Undergrad + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Accept' AS col_b, CASE WHEN count(F_Undergrad + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Accept END) > 0 THEN corr(F_Undergrad, Accept) END AS corr, count(F_Undergrad + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Enroll' AS col_b, CASE WHEN count(F_Undergrad + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Enroll END) > 0 THEN corr(F_Undergrad, Enroll) END AS corr, count(F_Undergrad + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(F_Undergrad + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Top10perc END) > 0 THEN corr(F_Undergrad, Top10perc) END AS corr, count(F_Undergrad + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(F_Undergrad + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Top25perc END) > 0 THEN corr(F_Undergrad, Top25perc) END AS corr, count(F_Undergrad + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(F_Undergrad + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN F_Undergrad END) > 0 THEN 1.0 END AS corr, count(F_Undergrad + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(F_Undergrad + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(F_Undergrad, P_Undergrad) END AS corr, count(F_Undergrad + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Outstate' AS col_b, CASE WHEN count(F_Undergrad + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Outstate END) > 0 THEN corr(F_Undergrad, Outstate) END AS corr, count(F_Undergrad + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(F_Undergrad + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Room_Board END) > 0 THEN corr(F_Undergrad, Room_Board) END AS corr, count(F_Undergrad + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Books' AS col_b, CASE WHEN count(F_Undergrad + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Books END) > 0 THEN corr(F_Undergrad, Books) END AS corr, count(F_Undergrad + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Personal' AS col_b, CASE WHEN count(F_Undergrad + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Personal END) > 0 THEN corr(F_Undergrad, Personal) END AS corr, count(F_Undergrad + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'PhD' AS col_b, CASE WHEN count(F_Undergrad + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN PhD END) > 0 THEN corr(F_Undergrad, PhD) END AS corr, count(F_Undergrad + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Terminal' AS col_b, CASE WHEN count(F_Undergrad + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Terminal END) > 0 THEN corr(F_Undergrad, Terminal) END AS corr, count(F_Undergrad + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(F_Undergrad + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(F_Undergrad, S_F_Ratio) END AS corr, count(F_Undergrad + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(F_Undergrad + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN perc_alumni END) > 0 THEN corr(F_Undergrad, perc_alumni) END AS corr, count(F_Undergrad + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Expend' AS col_b, CASE WHEN count(F_Undergrad + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Expend END) > 0 THEN corr(F_Undergrad, Expend) END AS corr, count(F_Undergrad + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'F_Undergrad' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(F_Undergrad + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN F_Undergrad END) > 0 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(F_Undergrad, Grad_Rate) END AS corr, count(F_Undergrad + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Apps' AS col_b, CASE WHEN count(P_Undergrad + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Apps END) > 0 THEN corr(P_Undergrad, Apps) END AS corr, count(P_Undergrad + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Accept' AS col_b, CASE WHEN count(P_Undergrad + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Accept END) > 0 THEN corr(P_Undergrad, Accept) END AS corr, count(P_Undergrad + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Enroll' AS col_b, CASE WHEN count(P_Undergrad + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Enroll END) > 0 THEN corr(P_Undergrad, Enroll) END AS corr, count(P_Undergrad + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(P_Undergrad + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Top10perc END) > 0 THEN corr(P_Undergrad, Top10perc) END AS corr, count(P_Undergrad + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(P_Undergrad + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Top25perc END) > 0 THEN corr(P_Undergrad, Top25perc) END AS corr, count(P_Undergrad + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(P_Undergrad + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(P_Undergrad, F_Undergrad) END AS corr, count(P_Undergrad + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(P_Undergrad + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN P_Undergrad END) > 0 THEN 1.0 END AS corr, count(P_Undergrad + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Outstate' AS col_b, CASE WHEN count(P_Undergrad + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Outstate END) > 0 THEN corr(P_Undergrad, Outstate) END AS corr, count(P_Undergrad + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(P_Undergrad + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Room_Board END) > 0 THEN corr(P_Undergrad, Room_Board) END AS corr, count(P_Undergrad + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Books' AS col_b, CASE WHEN count(P_Undergrad + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Books END) > 0 THEN corr(P_Undergrad, Books) END AS corr, count(P_Undergrad + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Personal' AS col_b, CASE WHEN count(P_Undergrad + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Personal END) > 0 THEN corr(P_Undergrad, Personal) END AS corr, count(P_Undergrad + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'PhD' AS col_b, CASE WHEN count(P_Undergrad + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN PhD END) > 0 THEN corr(P_Undergrad, PhD) END AS corr, count(P_Undergrad + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Terminal' AS col_b, CASE WHEN count(P_Undergrad + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Terminal END) > 0 THEN corr(P_Undergrad, Terminal) END AS corr, count(P_Undergrad + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(P_Undergrad + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(P_Undergrad, S_F_Ratio) END AS corr, count(P_Undergrad + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(P_Undergrad + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN perc_alumni END) > 0 THEN corr(P_Undergrad, perc_alumni) END AS corr, count(P_Undergrad + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Expend' AS col_b, CASE WHEN count(P_Undergrad + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Expend END) > 0 THEN corr(P_Undergrad, Expend) END AS corr, count(P_Undergrad + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'P_Undergrad' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(P_Undergrad + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN P_Undergrad END) > 0 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(P_Undergrad, Grad_Rate) END AS corr, count(P_Undergrad + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Apps' AS col_b, CASE WHEN count(Outstate + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Apps END) > 0 THEN corr(Outstate, Apps) END AS corr, count(Outstate + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Accept' AS col_b, CASE WHEN count(Outstate + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Accept END) > 0 THEN corr(Outstate, Accept) END AS corr, count(Outstate + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Outstate + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Enroll END) > 0 THEN corr(Outstate, Enroll) END AS corr, count(Outstate + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Outstate + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Top10perc END) > 0 THEN corr(Outstate, Top10perc) END AS corr, count(Outstate + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Outstate + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Top25perc END) > 0 THEN corr(Outstate, Top25perc) END AS corr, count(Outstate + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Outstate + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Outstate, F_Undergrad) END AS corr, count(Outstate + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Outstate + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Outstate, P_Undergrad) END AS corr, count(Outstate + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Outstate + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Outstate END) > 0 THEN 1.0 END AS corr, count(Outstate + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Outstate + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Room_Board END) > 0 THEN corr(Outstate, Room_Board) END AS corr, count(Outstate + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Books' AS col_b, CASE WHEN count(Outstate + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Books END) > 0 THEN corr(Outstate, Books) END AS corr, count(Outstate + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Personal' AS col_b, CASE WHEN count(Outstate + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Personal END) > 0 THEN corr(Outstate, Personal) END AS corr, count(Outstate + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'PhD' AS col_b, CASE WHEN count(Outstate + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN PhD END) > 0 THEN corr(Outstate, PhD) END AS corr, count(Outstate + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Outstate + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Terminal END) > 0 THEN corr(Outstate, Terminal) END AS corr, count(Outstate + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Outstate + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Outstate, S_F_Ratio) END AS corr, count(Outstate + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Outstate + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Outstate, perc_alumni) END AS corr, count(Outstate + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Expend' AS col_b, CASE WHEN count(Outstate + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Expend END) > 0 THEN corr(Outstate, Expend) END AS corr, count(Outstate + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Outstate' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Outstate + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Outstate END) > 0 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Outstate, Grad_Rate) END AS corr, count(Outstate + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Apps' AS col_b, CASE WHEN count(Room_Board + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Apps END) > 0 THEN corr(Room_Board, Apps) END AS corr, count(Room_Board + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Accept' AS col_b, CASE WHEN count(Room_Board + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Accept END) > 0 THEN corr(Room_Board, Accept) END AS corr, count(Room_Board + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Room_Board + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Enroll END) > 0 THEN corr(Room_Board, Enroll) END AS corr, count(Room_Board + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Room_Board + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Top10perc END) > 0 THEN corr(Room_Board, Top10perc) END AS corr, count(Room_Board + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Room_Board + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Top25perc END) > 0 THEN corr(Room_Board, Top25perc) END AS corr, count(Room_Board + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Room_Board + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Room_Board, F_Undergrad) END AS corr, count(Room_Board + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Room_Board + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Room_Board, P_Undergrad) END AS corr, count(Room_Board + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Room_Board + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Outstate END) > 0 THEN corr(Room_Board, Outstate) END AS corr, count(Room_Board + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Room_Board + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Room_Board END) > 0 THEN 1.0 END AS corr, count(Room_Board + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Books' AS col_b, CASE WHEN count(Room_Board + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Books END) > 0 THEN corr(Room_Board, Books) END AS corr, count(Room_Board + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Personal' AS col_b, CASE WHEN count(Room_Board + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Personal END) > 0 THEN corr(Room_Board, Personal) END AS corr, count(Room_Board + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'PhD' AS col_b, CASE WHEN count(Room_Board + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN PhD END) > 0 THEN corr(Room_Board, PhD) END AS corr, count(Room_Board + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Room_Board + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Terminal END) > 0 THEN corr(Room_Board, Terminal) END AS corr, count(Room_Board + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Room_Board + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Room_Board, S_F_Ratio) END AS corr, count(Room_Board + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Room_Board + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Room_Board, perc_alumni) END AS corr, count(Room_Board + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Expend' AS col_b, CASE WHEN count(Room_Board + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Expend END) > 0 THEN corr(Room_Board, Expend) END AS corr, count(Room_Board + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Room_Board' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Room_Board + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Room_Board END) > 0 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Room_Board, Grad_Rate) END AS corr, count(Room_Board + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Apps' AS col_b, CASE WHEN count(Books + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Apps END) > 0 THEN corr(Books, Apps) END AS corr, count(Books + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Accept' AS col_b, CASE WHEN count(Books + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Accept END) > 0 THEN corr(Books, Accept) END AS corr, count(Books + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Books + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Enroll END) > 0 THEN corr(Books, Enroll) END AS corr, count(Books + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Books + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Top10perc END) > 0 THEN corr(Books, Top10perc) END AS corr, count(Books + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Books + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Top25perc END) > 0 THEN corr(Books, Top25perc) END AS corr, count(Books + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Books + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Books, F_Undergrad) END AS corr, count(Books + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Books + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Books, P_Undergrad) END AS corr, count(Books + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Books + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Outstate END) > 0 THEN corr(Books, Outstate) END AS corr, count(Books + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Books + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Room_Board END) > 0 THEN corr(Books, Room_Board) END AS corr, count(Books + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Books' AS col_b, CASE WHEN count(Books + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Books END) > 0 THEN 1.0 END AS corr, count(Books + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Personal' AS col_b, CASE WHEN count(Books + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Personal END) > 0 THEN corr(Books, Personal) END AS corr, count(Books + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'PhD' AS col_b, CASE WHEN count(Books + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN PhD END) > 0 THEN corr(Books, PhD) END AS corr, count(Books + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Books + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Terminal END) > 0 THEN corr(Books, Terminal) END AS corr, count(Books + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Books + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Books, S_F_Ratio) END AS corr, count(Books + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Books + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Books, perc_alumni) END AS corr, count(Books + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Expend' AS col_b, CASE WHEN count(Books + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Expend END) > 0 THEN corr(Books, Expend) END AS corr, count(Books + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Books' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Books + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Books END) > 0 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Books, Grad_Rate) END AS corr, count(Books + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Apps' AS col_b, CASE WHEN count(Personal + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Apps END) > 0 THEN corr(Personal, Apps) END AS corr, count(Personal + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Accept' AS col_b, CASE WHEN count(Personal + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Accept END) > 0 THEN corr(Personal, Accept) END AS corr, count(Personal + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Personal + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Enroll END) > 0 THEN corr(Personal, Enroll) END AS corr, count(Personal + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Personal + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Top10perc END) > 0 THEN corr(Personal, Top10perc) END AS corr, count(Personal + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Personal + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Top25perc END) > 0 THEN corr(Personal, Top25perc) END AS corr, count(Personal + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Personal + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Personal, F_Undergrad) END AS corr, count(Personal + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Personal + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Personal, P_Undergrad) END AS corr, count(Personal + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Personal + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Outstate END) > 0 THEN corr(Personal, Outstate) END AS corr, count(Personal + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Personal + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Room_Board END) > 0 THEN corr(Personal, Room_Board) END AS corr, count(Personal + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Books' AS col_b, CASE WHEN count(Personal + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Books END) > 0 THEN corr(Personal, Books) END AS corr, count(Personal + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Personal' AS col_b, CASE WHEN count(Personal + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Personal END) > 0 THEN 1.0 END AS corr, count(Personal + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'PhD' AS col_b, CASE WHEN count(Personal + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN PhD END) > 0 THEN corr(Personal, PhD) END AS corr, count(Personal + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Personal + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Terminal END) > 0 THEN corr(Personal, Terminal) END AS corr, count(Personal + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Personal + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Personal, S_F_Ratio) END AS corr, count(Personal + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Personal + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Personal, perc_alumni) END AS corr, count(Personal + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Expend' AS col_b, CASE WHEN count(Personal + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Expend END) > 0 THEN corr(Personal, Expend) END AS corr, count(Personal + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Personal' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Personal + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Personal END) > 0 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Personal, Grad_Rate) END AS corr, count(Personal + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Apps' AS col_b, CASE WHEN count(PhD + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Apps END) > 0 THEN corr(PhD, Apps) END AS corr, count(PhD + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Accept' AS col_b, CASE WHEN count(PhD + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Accept END) > 0 THEN corr(PhD, Accept) END AS corr, count(PhD + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Enroll' AS col_b, CASE WHEN count(PhD + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Enroll END) > 0 THEN corr(PhD, Enroll) END AS corr, count(PhD + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(PhD + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Top10perc END) > 0 THEN corr(PhD, Top10perc) END AS corr, count(PhD + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(PhD + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Top25perc END) > 0 THEN corr(PhD, Top25perc) END AS corr, count(PhD + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(PhD + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(PhD, F_Undergrad) END AS corr, count(PhD + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(PhD + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(PhD, P_Undergrad) END AS corr, count(PhD + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Outstate' AS col_b, CASE WHEN count(PhD + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Outstate END) > 0 THEN corr(PhD, Outstate) END AS corr, count(PhD + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(PhD + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Room_Board END) > 0 THEN corr(PhD, Room_Board) END AS corr, count(PhD + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Books' AS col_b, CASE WHEN count(PhD + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Books END) > 0 THEN corr(PhD, Books) END AS corr, count(PhD + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Personal' AS col_b, CASE WHEN count(PhD + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Personal END) > 0 THEN corr(PhD, Personal) END AS corr, count(PhD + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'PhD' AS col_b, CASE WHEN count(PhD + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN PhD END) > 0 THEN 1.0 END AS corr, count(PhD + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Terminal' AS col_b, CASE WHEN count(PhD + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Terminal END) > 0 THEN corr(PhD, Terminal) END AS corr, count(PhD + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(PhD + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(PhD, S_F_Ratio) END AS corr, count(PhD + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(PhD + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN perc_alumni END) > 0 THEN corr(PhD, perc_alumni) END AS corr, count(PhD + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Expend' AS col_b, CASE WHEN count(PhD + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Expend END) > 0 THEN corr(PhD, Expend) END AS corr, count(PhD + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'PhD' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(PhD + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN PhD END) > 0 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(PhD, Grad_Rate) END AS corr, count(PhD + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Apps' AS col_b, CASE WHEN count(Terminal + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Apps END) > 0 THEN corr(Terminal, Apps) END AS corr, count(Terminal + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Accept' AS col_b, CASE WHEN count(Terminal + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Accept END) > 0 THEN corr(Terminal, Accept) END AS corr, count(Terminal + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Terminal + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Enroll END) > 0 THEN corr(Terminal, Enroll) END AS corr, count(Terminal + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Terminal + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Top10perc END) > 0 THEN corr(Terminal, Top10perc) END AS corr, count(Terminal + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Terminal + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Top25perc END) > 0 THEN corr(Terminal, Top25perc) END AS corr, count(Terminal + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Terminal + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Terminal, F_Undergrad) END AS corr, count(Terminal + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Terminal + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Terminal, P_Undergrad) END AS corr, count(Terminal + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Terminal + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Outstate END) > 0 THEN corr(Terminal, Outstate) END AS corr, count(Terminal + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Terminal + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Room_Board END) > 0 THEN corr(Terminal, Room_Board) END AS corr, count(Terminal + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Books' AS col_b, CASE WHEN count(Terminal + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Books END) > 0 THEN corr(Terminal, Books) END AS corr, count(Terminal + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Personal' AS col_b, CASE WHEN count(Terminal + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Personal END) > 0 THEN corr(Terminal, Personal) END AS corr, count(Terminal + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'PhD' AS col_b, CASE WHEN count(Terminal + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN PhD END) > 0 THEN corr(Terminal, PhD) END AS corr, count(Terminal + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Terminal + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Terminal END) > 0 THEN 1.0 END AS corr, count(Terminal + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Terminal + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Terminal, S_F_Ratio) END AS corr, count(Terminal + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Terminal + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Terminal, perc_alumni) END AS corr, count(Terminal + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Expend' AS col_b, CASE WHEN count(Terminal + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Expend END) > 0 THEN corr(Terminal, Expend) END AS corr, count(Terminal + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Terminal' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Terminal + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Terminal END) > 0 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Terminal, Grad_Rate) END AS corr, count(Terminal + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Apps' AS col_b, CASE WHEN count(S_F_Ratio + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Apps END) > 0 THEN corr(S_F_Ratio, Apps) END AS corr, count(S_F_Ratio + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Accept' AS col_b, CASE WHEN count(S_F_Ratio + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Accept END) > 0 THEN corr(S_F_Ratio, Accept) END AS corr, count(S_F_Ratio + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Enroll' AS col_b, CASE WHEN count(S_F_Ratio + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Enroll END) > 0 THEN corr(S_F_Ratio, Enroll) END AS corr, count(S_F_Ratio + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(S_F_Ratio + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Top10perc END) > 0 THEN corr(S_F_Ratio, Top10perc) END AS corr, count(S_F_Ratio + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(S_F_Ratio + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Top25perc END) > 0 THEN corr(S_F_Ratio, Top25perc) END AS corr, count(S_F_Ratio + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(S_F_Ratio + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(S_F_Ratio, F_Undergrad) END AS corr, count(S_F_Ratio + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(S_F_Ratio + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(S_F_Ratio, P_Undergrad) END AS corr, count(S_F_Ratio + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Outstate' AS col_b, CASE WHEN count(S_F_Ratio + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Outstate END) > 0 THEN corr(S_F_Ratio, Outstate) END AS corr, count(S_F_Ratio + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(S_F_Ratio + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Room_Board END) > 0 THEN corr(S_F_Ratio, Room_Board) END AS corr, count(S_F_Ratio + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Books' AS col_b, CASE WHEN count(S_F_Ratio + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Books END) > 0 THEN corr(S_F_Ratio, Books) END AS corr, count(S_F_Ratio + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Personal' AS col_b, CASE WHEN count(S_F_Ratio + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Personal END) > 0 THEN corr(S_F_Ratio, Personal) END AS corr, count(S_F_Ratio + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'PhD' AS col_b, CASE WHEN count(S_F_Ratio + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN PhD END) > 0 THEN corr(S_F_Ratio, PhD) END AS corr, count(S_F_Ratio + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Terminal' AS col_b, CASE WHEN count(S_F_Ratio + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Terminal END) > 0 THEN corr(S_F_Ratio, Terminal) END AS corr, count(S_F_Ratio + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(S_F_Ratio + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN S_F_Ratio END) > 0 THEN 1.0 END AS corr, count(S_F_Ratio + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(S_F_Ratio + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN perc_alumni END) > 0 THEN corr(S_F_Ratio, perc_alumni) END AS corr, count(S_F_Ratio + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Expend' AS col_b, CASE WHEN count(S_F_Ratio + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Expend END) > 0 THEN corr(S_F_Ratio, Expend) END AS corr, count(S_F_Ratio + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'S_F_Ratio' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(S_F_Ratio + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN S_F_Ratio END) > 0 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(S_F_Ratio, Grad_Rate) END AS corr, count(S_F_Ratio + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Apps' AS col_b, CASE WHEN count(perc_alumni + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Apps END) > 0 THEN corr(perc_alumni, Apps) END AS corr, count(perc_alumni + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Accept' AS col_b, CASE WHEN count(perc_alumni + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Accept END) > 0 THEN corr(perc_alumni, Accept) END AS corr, count(perc_alumni + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Enroll' AS col_b, CASE WHEN count(perc_alumni + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Enroll END) > 0 THEN corr(perc_alumni, Enroll) END AS corr, count(perc_alumni + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(perc_alumni + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Top10perc END) > 0 THEN corr(perc_alumni, Top10perc) END AS corr, count(perc_alumni + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(perc_alumni + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Top25perc END) > 0 THEN corr(perc_alumni, Top25perc) END AS corr, count(perc_alumni + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(perc_alumni + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(perc_alumni, F_Undergrad) END AS corr, count(perc_alumni + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(perc_alumni + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(perc_alumni, P_Undergrad) END AS corr, count(perc_alumni + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Outstate' AS col_b, CASE WHEN count(perc_alumni + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Outstate END) > 0 THEN corr(perc_alumni, Outstate) END AS corr, count(perc_alumni + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(perc_alumni + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Room_Board END) > 0 THEN corr(perc_alumni, Room_Board) END AS corr, count(perc_alumni + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Books' AS col_b, CASE WHEN count(perc_alumni + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Books END) > 0 THEN corr(perc_alumni, Books) END AS corr, count(perc_alumni + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Personal' AS col_b, CASE WHEN count(perc_alumni + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Personal END) > 0 THEN corr(perc_alumni, Personal) END AS corr, count(perc_alumni + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'PhD' AS col_b, CASE WHEN count(perc_alumni + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN PhD END) > 0 THEN corr(perc_alumni, PhD) END AS corr, count(perc_alumni + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Terminal' AS col_b, CASE WHEN count(perc_alumni + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Terminal END) > 0 THEN corr(perc_alumni, Terminal) END AS corr, count(perc_alumni + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(perc_alumni + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(perc_alumni, S_F_Ratio) END AS corr, count(perc_alumni + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(perc_alumni + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN perc_alumni END) > 0 THEN 1.0 END AS corr, count(perc_alumni + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Expend' AS col_b, CASE WHEN count(perc_alumni + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Expend END) > 0 THEN corr(perc_alumni, Expend) END AS corr, count(perc_alumni + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'perc_alumni' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(perc_alumni + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN perc_alumni END) > 0 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(perc_alumni, Grad_Rate) END AS corr, count(perc_alumni + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Apps' AS col_b, CASE WHEN count(Expend + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Apps END) > 0 THEN corr(Expend, Apps) END AS corr, count(Expend + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Accept' AS col_b, CASE WHEN count(Expend + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Accept END) > 0 THEN corr(Expend, Accept) END AS corr, count(Expend + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Expend + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Enroll END) > 0 THEN corr(Expend, Enroll) END AS corr, count(Expend + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Expend + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Top10perc END) > 0 THEN corr(Expend, Top10perc) END AS corr, count(Expend + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Expend + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Top25perc END) > 0 THEN corr(Expend, Top25perc) END AS corr, count(Expend + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Expend + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Expend, F_Undergrad) END AS corr, count(Expend + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Expend + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Expend, P_Undergrad) END AS corr, count(Expend + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Expend + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Outstate END) > 0 THEN corr(Expend, Outstate) END AS corr, count(Expend + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Expend + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Room_Board END) > 0 THEN corr(Expend, Room_Board) END AS corr, count(Expend + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Books' AS col_b, CASE WHEN count(Expend + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Books END) > 0 THEN corr(Expend, Books) END AS corr, count(Expend + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Personal' AS col_b, CASE WHEN count(Expend + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Personal END) > 0 THEN corr(Expend, Personal) END AS corr, count(Expend + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'PhD' AS col_b, CASE WHEN count(Expend + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN PhD END) > 0 THEN corr(Expend, PhD) END AS corr, count(Expend + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Expend + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Terminal END) > 0 THEN corr(Expend, Terminal) END AS corr, count(Expend + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Expend + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Expend, S_F_Ratio) END AS corr, count(Expend + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Expend + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Expend, perc_alumni) END AS corr, count(Expend + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Expend' AS col_b, CASE WHEN count(Expend + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Expend END) > 0 THEN 1.0 END AS corr, count(Expend + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Expend' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Expend + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Expend END) > 0 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Grad_Rate END) > 0 THEN corr(Expend, Grad_Rate) END AS corr, count(Expend + Grad_Rate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Apps' AS col_b, CASE WHEN count(Grad_Rate + Apps) >= 2 AND stddev_pop(CASE WHEN Apps IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Apps END) > 0 THEN corr(Grad_Rate, Apps) END AS corr, count(Grad_Rate + Apps) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Accept' AS col_b, CASE WHEN count(Grad_Rate + Accept) >= 2 AND stddev_pop(CASE WHEN Accept IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Accept END) > 0 THEN corr(Grad_Rate, Accept) END AS corr, count(Grad_Rate + Accept) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Enroll' AS col_b, CASE WHEN count(Grad_Rate + Enroll) >= 2 AND stddev_pop(CASE WHEN Enroll IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Enroll END) > 0 THEN corr(Grad_Rate, Enroll) END AS corr, count(Grad_Rate + Enroll) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Top10perc' AS col_b, CASE WHEN count(Grad_Rate + Top10perc) >= 2 AND stddev_pop(CASE WHEN Top10perc IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Top10perc END) > 0 THEN corr(Grad_Rate, Top10perc) END AS corr, count(Grad_Rate + Top10perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Top25perc' AS col_b, CASE WHEN count(Grad_Rate + Top25perc) >= 2 AND stddev_pop(CASE WHEN Top25perc IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Top25perc END) > 0 THEN corr(Grad_Rate, Top25perc) END AS corr, count(Grad_Rate + Top25perc) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'F_Undergrad' AS col_b, CASE WHEN count(Grad_Rate + F_Undergrad) >= 2 AND stddev_pop(CASE WHEN F_Undergrad IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN F_Undergrad END) > 0 THEN corr(Grad_Rate, F_Undergrad) END AS corr, count(Grad_Rate + F_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'P_Undergrad' AS col_b, CASE WHEN count(Grad_Rate + P_Undergrad) >= 2 AND stddev_pop(CASE WHEN P_Undergrad IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN P_Undergrad END) > 0 THEN corr(Grad_Rate, P_Undergrad) END AS corr, count(Grad_Rate + P_Undergrad) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Outstate' AS col_b, CASE WHEN count(Grad_Rate + Outstate) >= 2 AND stddev_pop(CASE WHEN Outstate IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Outstate END) > 0 THEN corr(Grad_Rate, Outstate) END AS corr, count(Grad_Rate + Outstate) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Room_Board' AS col_b, CASE WHEN count(Grad_Rate + Room_Board) >= 2 AND stddev_pop(CASE WHEN Room_Board IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Room_Board END) > 0 THEN corr(Grad_Rate, Room_Board) END AS corr, count(Grad_Rate + Room_Board) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Books' AS col_b, CASE WHEN count(Grad_Rate + Books) >= 2 AND stddev_pop(CASE WHEN Books IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Books END) > 0 THEN corr(Grad_Rate, Books) END AS corr, count(Grad_Rate + Books) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Personal' AS col_b, CASE WHEN count(Grad_Rate + Personal) >= 2 AND stddev_pop(CASE WHEN Personal IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Personal END) > 0 THEN corr(Grad_Rate, Personal) END AS corr, count(Grad_Rate + Personal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'PhD' AS col_b, CASE WHEN count(Grad_Rate + PhD) >= 2 AND stddev_pop(CASE WHEN PhD IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN PhD END) > 0 THEN corr(Grad_Rate, PhD) END AS corr, count(Grad_Rate + PhD) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Terminal' AS col_b, CASE WHEN count(Grad_Rate + Terminal) >= 2 AND stddev_pop(CASE WHEN Terminal IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Terminal END) > 0 THEN corr(Grad_Rate, Terminal) END AS corr, count(Grad_Rate + Terminal) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'S_F_Ratio' AS col_b, CASE WHEN count(Grad_Rate + S_F_Ratio) >= 2 AND stddev_pop(CASE WHEN S_F_Ratio IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN S_F_Ratio END) > 0 THEN corr(Grad_Rate, S_F_Ratio) END AS corr, count(Grad_Rate + S_F_Ratio) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'perc_alumni' AS col_b, CASE WHEN count(Grad_Rate + perc_alumni) >= 2 AND stddev_pop(CASE WHEN perc_alumni IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN perc_alumni END) > 0 THEN corr(Grad_Rate, perc_alumni) END AS corr, count(Grad_Rate + perc_alumni) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Expend' AS col_b, CASE WHEN count(Grad_Rate + Expend) >= 2 AND stddev_pop(CASE WHEN Expend IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Expend END) > 0 THEN corr(Grad_Rate, Expend) END AS corr, count(Grad_Rate + Expend) AS pairs FROM colleges
  UNION ALL
  SELECT 'Grad_Rate' AS col_a, 'Grad_Rate' AS col_b, CASE WHEN count(Grad_Rate + Grad_Rate) >= 2 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Grad_Rate END) > 0 AND stddev_pop(CASE WHEN Grad_Rate IS NOT NULL THEN Grad_Rate END) > 0 THEN 1.0 END AS corr, count(Grad_Rate + Grad_Rate) AS pairs FROM colleges
