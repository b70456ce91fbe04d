-- Month number, December flag and regime flags of each account report month.
SELECT report_dt,
       CAST(month(report_dt) AS INTEGER) AS month,
       CAST(month(report_dt) = 12 AS INTEGER) AS december,
       CAST(year(report_dt) = 2022 AND month(report_dt) = 3 AS INTEGER) AS m_2022_03,
       CAST(report_dt BETWEEN DATE '2022-02-01' AND DATE '2022-06-30' AS INTEGER) AS r_2022_02_06,
       CAST(report_dt >= DATE '2023-07-01' AS INTEGER) AS s_2023_07
FROM (SELECT DISTINCT report_dt FROM account_funds)
