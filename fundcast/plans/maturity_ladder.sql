-- Balance per month and currency by months left to the close month, in the twelve ladder buckets plus one beyond.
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
), left_months AS (
    SELECT report_dt, currency, balance,
           (year(close_month) * 12 + month(close_month)) - (year(report_dt) * 12 + month(report_dt)) AS l
    FROM coh
)
SELECT report_dt, currency,
       CAST(CASE WHEN l < 2 THEN 1 WHEN l < 4 THEN 2 WHEN l < 7 THEN 3 WHEN l < 10 THEN 4 WHEN l < 12 THEN 5
                 WHEN l < 13 THEN 6 WHEN l < 19 THEN 7 WHEN l < 25 THEN 8 WHEN l < 31 THEN 9 WHEN l < 37 THEN 10
                 WHEN l < 43 THEN 11 WHEN l < 61 THEN 12 ELSE 13 END AS INTEGER) AS ladder_bucket,
       sum(balance) AS balance
FROM left_months GROUP BY ALL
