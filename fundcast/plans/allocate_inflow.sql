-- Segment inflow split to cells by option share (svip and bvip merged into vip), then tenor share.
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
, cell AS (
    SELECT report_dt, segment, option_code, tenor_days, sum(inflow) AS inflow FROM shares GROUP BY ALL
), per_option AS (
    SELECT report_dt, segment, option_code, sum(inflow) AS opt_inflow FROM cell GROUP BY ALL
), totals AS (
    SELECT report_dt, segment, sum(opt_inflow) AS total FROM per_option GROUP BY ALL
), option_amount AS (
    SELECT p.report_dt, CASE WHEN p.segment IN ('svip', 'bvip') THEN 'vip' ELSE p.segment END AS segment, p.option_code,
           sum(t.total * coalesce(p.opt_inflow / nullif(t.total, 0), 0)) AS amount
    FROM per_option p JOIN totals t USING (report_dt, segment)
    GROUP BY ALL
), merged AS (
    SELECT report_dt, CASE WHEN segment IN ('svip', 'bvip') THEN 'vip' ELSE segment END AS segment, option_code, tenor_days,
           sum(inflow) AS inflow
    FROM cell GROUP BY ALL
), tenor_share AS (
    SELECT *, inflow / nullif(sum(inflow) OVER (PARTITION BY report_dt, segment, option_code), 0) AS tenor_share FROM merged
)
SELECT t.report_dt, t.segment, t.option_code, t.tenor_days, a.amount * coalesce(t.tenor_share, 0) AS inflow
FROM tenor_share t JOIN option_amount a USING (report_dt, segment, option_code)
