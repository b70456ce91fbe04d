-- First month (raised to 2021-01-31), last month and raw row count of each modelling table.
SELECT 'deposit_cohorts' AS source, greatest(min(report_dt), DATE '2021-01-31') AS first_dt, max(report_dt) AS last_dt,
       CAST(count(*) AS BIGINT) AS rows FROM deposit_cohorts
UNION ALL
SELECT 'new_business', greatest(min(report_dt), DATE '2021-01-31'), max(report_dt), CAST(count(*) AS BIGINT) FROM new_business
UNION ALL
SELECT 'account_funds', greatest(min(report_dt), DATE '2021-01-31'), max(report_dt), CAST(count(*) AS BIGINT) FROM account_funds
