-- Balance maturing and not renewing by close month and segment, 2024-07..2025-06.
WITH raw AS (
    SELECT * FROM deposit_cohorts
    QUALIFY row_number() OVER (PARTITION BY book_id, cohort_name, report_dt ORDER BY loaded_at DESC) = 1
), coh AS (
    SELECT * REPLACE (
        CASE WHEN upper(trim(currency)) = 'RUR' THEN 'RUB' ELSE upper(trim(currency)) END AS currency,
        CAST(last_day(try_strptime(trim(open_month) || '-01', '%Y-%m-%d')) AS DATE) AS open_month,
        CAST(last_day(try_strptime(trim(close_month) || '-01', '%Y-%m-%d')) AS DATE) AS close_month,
        CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance,
        CASE WHEN isnan(runoff) THEN NULL ELSE runoff END AS runoff,
        CASE WHEN isnan(initial_balance) THEN NULL ELSE initial_balance END AS initial_balance,
        CASE WHEN isnan(renewed_amount) THEN NULL ELSE renewed_amount END AS renewed_amount,
        CASE WHEN isnan(prev_balance) THEN NULL ELSE prev_balance END AS prev_balance,
        CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate
    )
    FROM raw
), live AS (
    SELECT * REPLACE (
        least(close_month, DATE '2050-01-31') AS close_month,
        coalesce(period, CAST(floor(date_diff('day', date_trunc('month', open_month), date_trunc('month', least(close_month, DATE '2050-01-31'))) / 30) + 1 AS INTEGER)) AS period,
        coalesce(option_code, 0) AS option_code
    )
    FROM coh
    WHERE report_dt = DATE '2024-06-30' AND currency = 'RUB' AND close_month > report_dt AND balance > 0
)
, agg AS (
    SELECT close_month AS report_dt, segment_code, sum(balance - coalesce(renewed_amount, 0)) AS closures FROM live GROUP BY ALL
), grid AS (
    SELECT CAST(last_day(m) AS DATE) AS report_dt, s AS segment_code
    FROM generate_series(DATE '2024-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS g(m), (VALUES (0), (1), (2)) AS v(s)
)
SELECT g.report_dt, CAST(g.segment_code AS INTEGER) AS segment_code, coalesce(a.closures, 0) AS closures
FROM grid g LEFT JOIN agg a USING (report_dt, segment_code)
