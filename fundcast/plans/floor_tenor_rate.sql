-- Transfer price at the largest tenor not longer than each live cohort's term, at 2024-06-30.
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
, feed AS (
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
    SELECT tenor_days, 100 * avg(value) AS ftp FROM clean
    WHERE rate_code = 'FTP_DEP' AND currency = 'RUB' AND last_day(value_date) = DATE '2024-06-30' GROUP BY ALL
), priced AS (
    SELECT book_id, cohort_name, CAST(period - 1 AS INTEGER) AS term_months,
           CASE WHEN period - 1 >= 36 THEN 1095 WHEN period - 1 >= 24 THEN 730 WHEN period - 1 >= 18 THEN 548
                WHEN period - 1 >= 12 THEN 365 WHEN period - 1 >= 6 THEN 180 ELSE 90 END AS tenor_days
    FROM live
)
SELECT p.book_id, p.cohort_name, p.term_months, CAST(p.tenor_days AS INTEGER) AS tenor_days, c.ftp
FROM priced p LEFT JOIN curve c USING (tenor_days)
