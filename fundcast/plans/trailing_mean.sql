-- Mean inflow of the previous six months per series, on full windows only.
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
, series AS (
    SELECT report_dt, book_id, segment, option_code, sum(inflow) AS inflow FROM shares GROUP BY ALL
), windowed AS (
    SELECT *,
        CASE WHEN count(inflow) OVER w6 = 6 THEN avg(inflow) OVER w6 END AS m,
        row_number() OVER (PARTITION BY book_id, segment, option_code ORDER BY report_dt) AS rn
    FROM series
    WINDOW w6 AS (PARTITION BY book_id, segment, option_code ORDER BY report_dt ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
), firsts AS (
    SELECT book_id, segment, option_code, arg_min(m, rn) AS first_m, min(rn) AS first_rn
    FROM windowed WHERE m IS NOT NULL GROUP BY ALL
)
SELECT w.report_dt, w.book_id, w.segment, w.option_code, w.inflow,
       CASE WHEN f.first_rn IS NOT NULL AND w.rn < f.first_rn THEN f.first_m ELSE w.m END AS mean_n
FROM windowed w LEFT JOIN firsts f USING (book_id, segment, option_code)
