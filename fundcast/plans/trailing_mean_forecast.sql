-- Flat ESCROW forecast per series at the mean of its last three months to 2024-06-30.
WITH panel AS (
    SELECT report_dt, salary_flag, pensioner_flag, segment_code,
           CAST(sum(balance) AS DOUBLE) AS balance, CAST(sum(accounts) AS BIGINT) AS accounts
    FROM account_funds
    WHERE upper(trim(product)) = 'ESCROW'
      AND (CASE WHEN upper(trim(currency)) = 'RUR' THEN 'RUB' ELSE upper(trim(currency)) END) = 'RUB'
    GROUP BY ALL
)
, hist AS (
    SELECT *, row_number() OVER (PARTITION BY salary_flag, pensioner_flag, segment_code ORDER BY report_dt DESC) AS rn
    FROM panel WHERE report_dt <= DATE '2024-06-30'
), level AS (
    SELECT salary_flag, pensioner_flag, segment_code, avg(balance) AS forecast FROM hist WHERE rn <= 3 GROUP BY ALL
)
SELECT k.salary_flag, k.pensioner_flag, k.segment_code, CAST(last_day(DATE '2024-06-01' + h * INTERVAL 1 MONTH) AS DATE) AS report_dt,
       forecast
FROM (SELECT DISTINCT salary_flag, pensioner_flag, segment_code FROM panel) k
CROSS JOIN range(1, 13) AS r(h)
LEFT JOIN level l ON l.salary_flag IS NOT DISTINCT FROM k.salary_flag
                 AND l.pensioner_flag IS NOT DISTINCT FROM k.pensioner_flag
                 AND l.segment_code IS NOT DISTINCT FROM k.segment_code
