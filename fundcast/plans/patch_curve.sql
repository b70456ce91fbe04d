-- Monthly curve with 2022-03 smoothed toward the next month and one hand-set value.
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
    SELECT rate_code, currency, CAST(tenor_days AS INTEGER) AS tenor_days,
           CAST(last_day(value_date) AS DATE) AS report_dt, 100 * avg(value) AS value
    FROM clean WHERE tenor_days IS NOT NULL
    GROUP BY ALL
)
SELECT c.rate_code, c.currency, c.tenor_days, c.report_dt,
       CASE WHEN c.rate_code = 'FTP_DEP' AND c.currency = 'RUB' AND c.tenor_days = 365 AND c.report_dt = DATE '2023-12-31' THEN 12.0
            WHEN c.report_dt = DATE '2022-03-31' AND n.value IS NOT NULL THEN (5 * c.value + n.value) / 6
            ELSE c.value END AS value
FROM curve c
LEFT JOIN curve n ON n.rate_code = c.rate_code AND n.currency = c.currency AND n.tenor_days = c.tenor_days
                 AND n.report_dt = CAST(last_day(c.report_dt + INTERVAL 1 DAY) AS DATE)
