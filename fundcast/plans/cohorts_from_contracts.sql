WITH live AS (
    SELECT *, COALESCE(last_renewal_dt - open_dt > 10, FALSE) AS renewed
    FROM (SELECT DISTINCT ON (contract_id) * FROM deposit_contracts)
    WHERE open_dt <= DATE '2024-12-31' AND (close_dt IS NULL OR close_dt > DATE '2024-12-31')
      AND strftime(plan_close_dt, '%Y-%m') > '2024-12' AND balance > 0
), named AS (
    SELECT *, CASE WHEN renewed THEN last_renewal_dt ELSE open_dt END AS started,
        CASE WHEN balance < 100000 THEN 1 WHEN balance < 400000 THEN 2 WHEN balance < 1000000 THEN 3 WHEN balance < 2000000 THEN 4 ELSE 5 END AS size,
        REPLACE(UPPER(TRIM(currency)), 'RUR', 'RUB') AS money
    FROM live
), cohort AS (
    SELECT book_id, strftime(started, '%Y-%m') AS open_month, strftime(plan_close_dt, '%Y-%m') AS close_month, size AS size_bucket,
        CAST(12 * (year(plan_close_dt) - year(started)) + month(plan_close_dt) - month(started) + 1 AS INT) AS period,
        CAST(LEAST(GREATEST(CEIL(rate), 0), 100) AS INT) AS rate_bucket, COALESCE(option_code, 0) AS option_code, segment_code,
        CAST(renewed AS INT) AS quality_flag, money AS currency, balance, rate, day(plan_close_dt) AS due_day
    FROM named
)
SELECT DATE '2024-12-31' AS report_dt, book_id,
    concat_ws('_', open_month, close_month, size_bucket, period, rate_bucket, option_code, segment_code, quality_flag, currency) AS cohort_name,
    open_month, close_month, size_bucket, period, rate_bucket, option_code, segment_code, quality_flag, currency,
    COUNT(*) AS contracts, SUM(balance) AS amount, SUM(rate * balance) / SUM(balance) AS rate, AVG(due_day) AS close_day
FROM cohort
GROUP BY ALL
