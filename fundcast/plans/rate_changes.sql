-- Row-lagged differences and percent changes of the monthly FTP_DEP curve.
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
), lagged AS (
    SELECT *,
        lag(value, 1) OVER w AS l1, lag(value, 3) OVER w AS l3, lag(value, 6) OVER w AS l6, lag(value, 12) OVER w AS l12
    FROM curve
    WINDOW w AS (PARTITION BY currency, tenor_days ORDER BY report_dt)
)
SELECT currency, tenor_days, report_dt, value,
       value - l1 AS diff_1, value - l3 AS diff_3, value - l6 AS diff_6, value - l12 AS diff_12,
       (value - l1) / nullif(l1, 0) AS pct_1, (value - l12) / nullif(l12, 0) AS pct_12
FROM lagged
