WITH plan AS (
    SELECT book_id, currency, target_dt, target_balance AS target
    FROM book_targets
    QUALIFY row_number() OVER (PARTITION BY book_id, currency, target_dt
                               ORDER BY set_at DESC NULLS LAST, target_balance DESC NULLS LAST) = 1
),
latest AS (
    SELECT *, CASE WHEN upper(trim(currency)) = 'RUR' THEN 'RUB' ELSE upper(trim(currency)) END AS cur
    FROM deposit_cohorts
    QUALIFY row_number() OVER (PARTITION BY book_id, cohort_name, report_dt ORDER BY loaded_at DESC) = 1
),
live AS (
    SELECT book_id, cur, report_dt, balance, renewal_count,
           strptime(open_month || '-01', '%Y-%m-%d')::DATE AS opened,
           strptime(close_month || '-01', '%Y-%m-%d')::DATE AS closes,
           CASE WHEN renewed_amount IS NULL OR isnan(renewed_amount) THEN 0 ELSE renewed_amount END AS renewed
    FROM latest
    WHERE balance > 0 AND NOT isnan(balance)
      AND strptime(close_month || '-01', '%Y-%m-%d')::DATE > report_dt
),
sums AS (
    SELECT p.book_id, p.currency, p.target_dt, p.target,
           coalesce((SELECT sum(balance) FROM live l WHERE l.book_id = p.book_id AND l.cur = p.currency
                     AND l.report_dt = date_trunc('month', p.target_dt) - INTERVAL 1 DAY), 0) AS opening,
           coalesce((SELECT sum(balance - renewed) FROM live l WHERE l.book_id = p.book_id AND l.cur = p.currency
                     AND l.report_dt = date_trunc('month', p.target_dt) - INTERVAL 1 DAY
                     AND l.closes = date_trunc('month', p.target_dt)), 0) AS maturing,
           coalesce((SELECT sum(balance) FROM live l WHERE l.book_id = p.book_id AND l.cur = p.currency
                     AND l.report_dt < date_trunc('month', p.target_dt)
                     AND l.report_dt >= date_trunc('month', p.target_dt) - INTERVAL 3 MONTH
                     AND l.opened = date_trunc('month', l.report_dt)
                     AND (l.renewal_count IS NULL OR isnan(l.renewal_count) OR l.renewal_count < 1)), 0) / 3 AS usual
    FROM plan p
    WHERE p.target IS NOT NULL
      AND EXISTS (SELECT 1 FROM deposit_cohorts d WHERE d.report_dt = date_trunc('month', p.target_dt) - INTERVAL 1 DAY)
)
SELECT book_id, currency, target_dt, target, opening, maturing,
       target - opening + maturing AS needed, usual,
       (target - opening + maturing) / nullif(usual, 0) AS factor
FROM sums
