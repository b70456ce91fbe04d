-- Each current-account series with the next twelve month-ends after 2024-06-30.
WITH panel AS (
    SELECT report_dt, salary_flag, pensioner_flag, segment_code,
           CAST(sum(balance) AS DOUBLE) AS balance, CAST(sum(accounts) AS BIGINT) AS accounts
    FROM account_funds
    WHERE upper(trim(product)) = 'CURRENT'
      AND (CASE WHEN upper(trim(currency)) = 'RUR' THEN 'RUB' ELSE upper(trim(currency)) END) = 'RUB'
    GROUP BY ALL
)
SELECT k.salary_flag, k.pensioner_flag, k.segment_code, CAST(last_day(DATE '2024-06-01' + h * INTERVAL 1 MONTH) AS DATE) AS report_dt,
       CAST(h AS INTEGER) AS months_ahead
FROM (SELECT DISTINCT salary_flag, pensioner_flag, segment_code FROM panel) k, range(1, 13) AS r(h)
