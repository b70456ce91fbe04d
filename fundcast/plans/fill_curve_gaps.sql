-- Daily feed (largest value of a day) on a full calendar per series, filled forward, in percent.
WITH feed AS (
    SELECT DISTINCT rate_code, currency, value_date, tenor, value FROM ftp_feed
), clean AS (
    SELECT rate_code,
           CASE WHEN upper(trim(currency)) = 'RUR' THEN 'RUB' ELSE upper(trim(currency)) END AS currency,
           CAST(CASE upper(trim(tenor)) WHEN '1M' THEN 30 WHEN '3M' THEN 90 WHEN '6M' THEN 180 WHEN '1Y' THEN 365
                WHEN '18M' THEN 548 WHEN '2Y' THEN 730 WHEN '3Y' THEN 1095 END AS INTEGER) AS tenor_days,
           value_date, value
    FROM feed
    WHERE value IS NOT NULL AND NOT isnan(value)
), daily AS (
    SELECT rate_code, currency, tenor_days, value_date, max(value) AS value
    FROM clean WHERE tenor_days IS NOT NULL GROUP BY ALL
), bounds AS (
    SELECT rate_code, currency, tenor_days, min(value_date) AS lo, max(value_date) AS hi FROM daily GROUP BY ALL
), cal AS (
    SELECT rate_code, currency, tenor_days, CAST(d AS DATE) AS value_date
    FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
), joined AS (
    SELECT c.*, d.value FROM cal c LEFT JOIN daily d USING (rate_code, currency, tenor_days, value_date)
)
SELECT rate_code, currency, tenor_days, value_date,
       100 * last_value(value IGNORE NULLS) OVER (PARTITION BY rate_code, currency, tenor_days ORDER BY value_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       value IS NULL AS filled
FROM joined
