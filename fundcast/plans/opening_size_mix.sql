-- Size-bucket shares of initial balance of cohorts opened since 2023-12, per segment and option.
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
)
, agg AS (
    SELECT segment_code, option_code, size_bucket, sum(initial_balance) AS b FROM coh
    WHERE report_dt = DATE '2024-06-30' AND open_month >= DATE '2023-12-31' GROUP BY ALL
), grid AS (
    SELECT s AS segment_code, o AS option_code, b AS size_bucket
    FROM (VALUES (0), (1), (2)) s(s), (VALUES (0), (1), (2), (3)) o(o), (VALUES (1), (2), (3), (4), (5)) b(b)
), j AS (
    SELECT g.*, a.b, sum(a.b) OVER (PARTITION BY g.segment_code, g.option_code) AS tot
    FROM grid g LEFT JOIN agg a USING (segment_code, option_code, size_bucket)
)
SELECT CAST(segment_code AS INTEGER) AS segment_code, CAST(option_code AS INTEGER) AS option_code,
       CAST(size_bucket AS INTEGER) AS size_bucket,
       CASE WHEN coalesce(tot, 0) = 0 THEN 0.2 ELSE coalesce(b, 0) / tot END AS share
FROM j
