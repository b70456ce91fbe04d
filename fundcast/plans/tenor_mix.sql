-- Share of each month's inflow per tenor band, rounded half to even to 2 places.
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
, banded AS (
    SELECT report_dt, CASE tenor_days WHEN 90 THEN 2 WHEN 180 THEN 3 WHEN 365 THEN 5 WHEN 548 THEN 6 WHEN 730 THEN 6
                                      WHEN 1095 THEN 7 END AS band, inflow
    FROM shares
), per_band AS (
    SELECT report_dt, CAST(band AS INTEGER) AS band, sum(inflow) AS inflow FROM banded WHERE band IS NOT NULL GROUP BY ALL
)
SELECT report_dt, band, inflow,
       round_even(inflow / nullif(sum(inflow) OVER (PARTITION BY report_dt), 0), 2) AS share,
       CAST(date_trunc('month', report_dt) AS DATE) AS month_start, report_dt AS month_end
FROM per_band
