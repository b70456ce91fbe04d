-- Monthly FTP_DEP RUB curve over 2023-07..2024-06 on the six deposit tenors; 0.01 where missing.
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
    SELECT tenor_days, CAST(last_day(value_date) AS DATE) AS report_dt, 100 * avg(value) AS value
    FROM clean WHERE rate_code = 'FTP_DEP' AND currency = 'RUB' AND tenor_days IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT CAST(last_day(m) AS DATE) AS report_dt, t AS tenor_days
    FROM generate_series(DATE '2023-07-01', DATE '2024-06-01', INTERVAL 1 MONTH) AS g(m),
         (VALUES (90), (180), (365), (548), (730), (1095)) AS v(t)
)
SELECT g.report_dt, CAST(g.tenor_days AS INTEGER) AS tenor_days, coalesce(c.value, 0.01) AS ftp
FROM grid g LEFT JOIN curve c USING (report_dt, tenor_days)
