-- Month-end volume per product: average plus half the change from the previous month.
WITH monthly AS (
    SELECT upper(trim(product)) AS product, report_dt, CAST(sum(balance) AS DOUBLE) AS avg FROM account_funds GROUP BY ALL
), w AS (
    SELECT *, lag(avg) OVER (PARTITION BY product ORDER BY report_dt) AS prev,
              lead(avg) OVER (PARTITION BY product ORDER BY report_dt) AS nxt
    FROM monthly
)
SELECT product, report_dt, avg, avg + coalesce(avg - prev, nxt - avg, 0) / 2 AS end_volume FROM w
