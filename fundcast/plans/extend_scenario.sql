-- FTP_DEP RUB monthly curve per tenor carried forward to 2024-06-30 + 6 months; 0.01 where nothing precedes.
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
    SELECT CAST(tenor_days AS INTEGER) AS tenor_days, CAST(last_day(value_date) AS DATE) AS report_dt, 100 * avg(value) AS ftp
    FROM clean WHERE rate_code = 'FTP_DEP' AND currency = 'RUB' AND tenor_days IN (90, 180, 365, 548, 730, 1095)
      AND value_date <= DATE '2024-06-30'
    GROUP BY ALL
), starts AS (
    SELECT tenor_days, min(report_dt) AS first_dt FROM curve GROUP BY ALL
), grid AS (
    SELECT tenor_days, CAST(last_day(m) AS DATE) AS report_dt
    FROM starts, generate_series(date_trunc('month', first_dt), DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), joined AS (
    SELECT g.tenor_days, g.report_dt, c.ftp AS own FROM grid g LEFT JOIN curve c USING (tenor_days, report_dt)
)
SELECT tenor_days, report_dt,
       coalesce(last_value(own IGNORE NULLS) OVER (PARTITION BY tenor_days ORDER BY report_dt
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.01) AS ftp,
       own IS NULL AS carried
FROM joined
