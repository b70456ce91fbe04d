-- Curve value and monthly change held from the first month on or after 2024-01-31.
WITH feed AS (
    SELECT DISTINCT rate_code, currency, value_date, tenor, value FROM ftp_feed
), clean AS (
    SELECT rate_code,
           CASE WHEN upper(trim(currency)) = 'RUR' THEN 'RUB' ELSE upper(trim(currency)) END AS currency,
           CASE upper(trim(tenor)) WHEN '1M' THEN 30 WHEN '3M' THEN 90 WHEN '6M' THEN 180 WHEN '1Y' THEN 365
                WHEN '18M' THEN 548 WHEN '2Y' THEN 730 WHEN '3Y' THEN 1095 END AS tenor_days,
           value_date, value
    FROM feed
    WHERE value IS NOT NULL AND NOT isnan(value) AND value_date >= DATE '2019-01-01'
), curve AS (
    SELECT currency, CAST(tenor_days AS INTEGER) AS tenor_days, CAST(last_day(value_date) AS DATE) AS report_dt,
           100 * avg(value) AS value
    FROM clean WHERE rate_code = 'FTP_DEP' AND tenor_days IS NOT NULL
    GROUP BY ALL
), rc AS (
    SELECT *, value - lag(value) OVER (PARTITION BY currency, tenor_days ORDER BY report_dt) AS diff_1 FROM curve
), d0 AS (
    SELECT currency, tenor_days, min(report_dt) AS d0 FROM rc WHERE report_dt >= DATE '2024-01-31' GROUP BY ALL
), frozen AS (
    SELECT rc.currency, rc.tenor_days, d0.d0, rc.value, rc.diff_1
    FROM rc JOIN d0 ON rc.currency = d0.currency AND rc.tenor_days = d0.tenor_days AND rc.report_dt = d0.d0
)
SELECT rc.currency, rc.tenor_days, rc.report_dt,
       CASE WHEN f.d0 IS NOT NULL AND rc.report_dt >= f.d0 THEN f.value ELSE rc.value END AS value,
       CASE WHEN f.d0 IS NOT NULL AND rc.report_dt >= f.d0 THEN f.diff_1 ELSE rc.diff_1 END AS diff_1
FROM rc LEFT JOIN frozen f ON rc.currency = f.currency AND rc.tenor_days = f.tenor_days
