-- Each origin's total carried over its horizon, beside the actual totals, in billions.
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
, span AS (
    SELECT min(report_dt) AS first_dt, max(report_dt) AS last_dt FROM coh
), cal AS (
    SELECT CAST(s AS INTEGER) AS step, CAST(last_day(DATE '2023-06-01' + s * INTERVAL 1 MONTH) AS DATE) AS origin
    FROM range(0, 6) AS r(s)
), kept AS (
    SELECT c.step, c.origin, span.first_dt FROM cal c, span
    WHERE c.origin <= CAST(last_day(span.last_dt - INTERVAL 3 MONTH) AS DATE)
), rolled AS (
    SELECT step, origin, CAST(last_day(origin + h * INTERVAL 1 MONTH) AS DATE) AS report_dt, CAST(h AS INTEGER) AS months_ahead,
           first_dt AS train_start
    FROM kept, range(1, 4) AS r(h)
), truth AS (
    SELECT report_dt, sum(balance) AS balance FROM coh WHERE currency = 'RUB' GROUP BY ALL
), aligned AS (
    SELECT r.step, r.origin, r.report_dt, r.months_ahead, o.balance / 1e9 AS pred, t.balance / 1e9 AS truth
    FROM rolled r JOIN truth o ON o.report_dt = r.origin JOIN truth t ON t.report_dt = r.report_dt
)
SELECT step, origin, report_dt, months_ahead, pred, truth FROM aligned
