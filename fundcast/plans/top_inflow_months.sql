-- The three months with the largest inflow per segment, ties to the later month.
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
, per_month AS (
    SELECT report_dt, segment, sum(inflow) AS inflow FROM shares GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY inflow DESC, report_dt DESC) AS rank_no FROM per_month
)
SELECT segment, CAST(rank_no AS INTEGER) AS rank_no, report_dt, inflow FROM ranked WHERE rank_no <= 3
