-- Month-end curve per code, currency and tenor: 100 x mean of the month's values.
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
)
SELECT rate_code, currency, CAST(tenor_days AS INTEGER) AS tenor_days,
       CAST(last_day(value_date) AS DATE) AS report_dt,
       100 * avg(value) AS value, CAST(count(DISTINCT value_date) AS BIGINT) AS days
FROM clean
WHERE tenor_days IS NOT NULL
GROUP BY ALL
