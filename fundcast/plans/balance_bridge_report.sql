-- Monthly bridge of the deposit book per currency and cell: balance, flows, opening balance and gain.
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
, dec AS (
    SELECT *,
        CAST(CASE WHEN period - 1 <= 4 THEN 90 WHEN period - 1 <= 8 THEN 180 WHEN period - 1 <= 14 THEN 365
                  WHEN period - 1 <= 19 THEN 548 WHEN period - 1 <= 25 THEN 730 ELSE 1095 END AS INTEGER) AS tenor_days
    FROM (
        SELECT * REPLACE (
            coalesce(period, CAST(floor(date_diff('day', date_trunc('month', open_month), date_trunc('month', close_month)) / 30) + 1 AS INTEGER)) AS period,
            coalesce(option_code, 0) AS option_code
        ) FROM coh
    )
), flows AS (
    SELECT report_dt, currency, segment_code, option_code, tenor_days,
           balance AS bal,
           CASE WHEN open_month = report_dt AND renewal_count < 1 THEN balance END AS new_b,
           CASE WHEN open_month = report_dt AND renewal_count >= 1 THEN balance END AS ren,
           CASE WHEN option_code = 0 THEN runoff END AS ew,
           CASE WHEN option_code <> 0 THEN runoff END AS ops,
           CASE WHEN prev_balance > 0 AND close_month IS DISTINCT FROM report_dt THEN balance - prev_balance - runoff END AS intr,
           CAST(NULL AS DOUBLE) AS closed
    FROM dec
    UNION ALL
    SELECT CAST(last_day(report_dt + INTERVAL 1 MONTH) AS DATE), currency, segment_code, option_code, tenor_days,
           NULL, NULL, NULL, NULL, NULL, NULL, -(balance - coalesce(renewed_amount, 0))
    FROM dec WHERE close_month = CAST(last_day(report_dt + INTERVAL 1 MONTH) AS DATE)
      AND report_dt < (SELECT max(report_dt) FROM deposit_cohorts)
), bridge AS (
    SELECT report_dt, currency, segment_code, option_code, tenor_days,
           coalesce(sum(bal), 0) AS balance, coalesce(sum(new_b), 0) AS new, coalesce(sum(ren), 0) AS renewal,
           coalesce(sum(closed), 0) AS closed, coalesce(sum(ew), 0) AS early_withdrawal,
           coalesce(sum(ops), 0) AS operations, coalesce(sum(intr), 0) AS interest
    FROM flows GROUP BY ALL
)
SELECT b.*, p.balance AS opening,
       b.new + b.closed + b.early_withdrawal + b.operations + b.interest AS gain
FROM bridge b
LEFT JOIN bridge p ON p.currency IS NOT DISTINCT FROM b.currency AND p.segment_code IS NOT DISTINCT FROM b.segment_code
                  AND p.option_code = b.option_code AND p.tenor_days = b.tenor_days
                  AND p.report_dt = CAST(last_day(b.report_dt - INTERVAL 1 MONTH) AS DATE)
