-- Monthly FTP_DEP curve with backward as-of lags of 1, 3 and 12 months on the month index.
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
), indexed AS (
    SELECT *, year(report_dt) * 12 + month(report_dt) AS m FROM curve
)
SELECT a.currency, a.tenor_days, a.report_dt, a.value,
       (SELECT arg_max(b.value, b.m) FROM indexed b WHERE b.currency = a.currency AND b.tenor_days = a.tenor_days AND b.m <= a.m - 1) AS value_lag1,
       (SELECT arg_max(b.value, b.m) FROM indexed b WHERE b.currency = a.currency AND b.tenor_days = a.tenor_days AND b.m <= a.m - 3) AS value_lag3,
       (SELECT arg_max(b.value, b.m) FROM indexed b WHERE b.currency = a.currency AND b.tenor_days = a.tenor_days AND b.m <= a.m - 12) AS value_lag12
FROM indexed a
