-- Tenor rows of months whose inflow over tenors exceeds the segment's threshold.
WITH nb AS (
    SELECT DISTINCT * FROM new_business
), cells AS (
    SELECT report_dt, book_id, lower(trim(segment)) AS segment, option_code, tenor_days,
           sum(inflow) AS inflow, CAST(sum(contracts) AS BIGINT) AS contracts,
           sum(CASE WHEN rate IS NOT NULL AND NOT isnan(rate) THEN inflow * rate END)
             / nullif(sum(CASE WHEN rate IS NOT NULL AND NOT isnan(rate) THEN inflow END), 0) AS rate
    FROM nb GROUP BY ALL
), shares AS (
    SELECT *, inflow / nullif(sum(inflow) OVER (PARTITION BY report_dt, book_id, segment, option_code), 0) AS share
    FROM cells
)
, totals AS (
    SELECT *, sum(inflow) OVER (PARTITION BY report_dt, book_id, segment, option_code) AS month_total FROM shares
)
SELECT report_dt, book_id, segment, option_code, tenor_days, inflow
FROM totals
WHERE month_total > CASE segment WHEN 'mass' THEN 1e9 WHEN 'priv' THEN 3e8 WHEN 'svip' THEN 1.5e8 WHEN 'bvip' THEN 1.5e8 ELSE 0 END
