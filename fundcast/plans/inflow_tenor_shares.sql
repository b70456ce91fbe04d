-- Clean monthly inflow per book and cell with each tenor's share.
WITH nb AS (
    SELECT DISTINCT * FROM new_business
), cells AS (
    SELECT report_dt, book_id, lower(trim(segment)) AS segment, option_code, tenor_days,
           sum(inflow) AS inflow, CAST(sum(contracts) AS BIGINT) AS contracts,
           coalesce(sum(CASE WHEN rate IS NOT NULL AND NOT isnan(rate) THEN inflow * rate END)
             / nullif(sum(CASE WHEN rate IS NOT NULL AND NOT isnan(rate) THEN inflow END), 0),
             avg(CASE WHEN rate IS NOT NULL AND NOT isnan(rate) THEN rate END)) AS rate
    FROM nb GROUP BY ALL
), shares AS (
    SELECT *, inflow / nullif(sum(inflow) OVER (PARTITION BY report_dt, book_id, segment, option_code), 0) AS share
    FROM cells
)
SELECT report_dt, book_id, segment, option_code, tenor_days, inflow, contracts, rate, share FROM shares
