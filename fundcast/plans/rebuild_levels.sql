-- Levels compounded from each series' mean log growth of its last 12 months to 2024-06-30.
WITH panel AS (
    SELECT report_dt, salary_flag, pensioner_flag, segment_code,
           CAST(sum(balance) AS DOUBLE) AS balance, CAST(sum(accounts) AS BIGINT) AS accounts
    FROM account_funds
    WHERE upper(trim(product)) = 'CURRENT'
      AND (CASE WHEN upper(trim(currency)) = 'RUR' THEN 'RUB' ELSE upper(trim(currency)) END) = 'RUB'
    GROUP BY ALL
)
, hist AS (
    SELECT *, CASE WHEN balance > 0 THEN ln(balance) END AS ln_b FROM panel WHERE report_dt <= DATE '2024-06-30'
), grown AS (
    SELECT *, ln_b - lag(ln_b) OVER (PARTITION BY salary_flag, pensioner_flag, segment_code ORDER BY report_dt) AS dln,
           row_number() OVER (PARTITION BY salary_flag, pensioner_flag, segment_code ORDER BY report_dt DESC) AS rn
    FROM hist
), g AS (
    SELECT salary_flag, pensioner_flag, segment_code, avg(dln) AS growth FROM grown WHERE rn <= 12 GROUP BY ALL
), last AS (
    SELECT salary_flag, pensioner_flag, segment_code, CASE WHEN balance > 0 THEN ln(balance) END AS ln0
    FROM hist WHERE report_dt = DATE '2024-06-30'
), keys AS (
    SELECT DISTINCT salary_flag, pensioner_flag, segment_code FROM panel
)
SELECT k.salary_flag, k.pensioner_flag, k.segment_code,
       CAST(last_day(DATE '2024-06-01' + h * INTERVAL 1 MONTH) AS DATE) AS report_dt, g.growth,
       exp(l.ln0 + h * g.growth) AS level
FROM keys k, range(1, 13) AS r(h)
LEFT JOIN g ON g.salary_flag IS NOT DISTINCT FROM k.salary_flag AND g.pensioner_flag IS NOT DISTINCT FROM k.pensioner_flag
           AND g.segment_code IS NOT DISTINCT FROM k.segment_code
LEFT JOIN last l ON l.salary_flag IS NOT DISTINCT FROM k.salary_flag AND l.pensioner_flag IS NOT DISTINCT FROM k.pensioner_flag
           AND l.segment_code IS NOT DISTINCT FROM k.segment_code
