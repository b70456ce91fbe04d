-- Transfer price blended by the origin month's option and tenor shares of inflow, per scenario month and segment.
WITH raw AS (
    SELECT scenario_id,
           CASE WHEN upper(trim(currency)) = 'RUR' THEN 'RUB' ELSE upper(trim(currency)) END AS currency,
           origin_dt, horizon_months, replace(trim(payload), 'NaN', 'null') AS p
    FROM scenario_inputs
), unwrapped AS (
    SELECT *, trim(CASE WHEN p LIKE '"%' THEN json_extract_string(p, '$') ELSE p END) AS t FROM raw
), readable AS (
    SELECT * FROM unwrapped WHERE json_valid(t)
), keyed AS (
    SELECT scenario_id, currency, origin_dt, horizon_months, k AS name, json_extract(t, '$."' || k || '"') AS arr
    FROM readable, unnest(json_keys(t)) AS u(k)
    WHERE t LIKE '{%'
), listed AS (
    SELECT scenario_id, currency, origin_dt, horizon_months, json_extract_string(e, '$.name') AS name,
           json_extract(e, '$.values') AS arr
    FROM readable, unnest(json_extract(t, '$[*]')) AS u(e)
    WHERE t LIKE '[%'
), params AS (
    SELECT * FROM keyed UNION ALL SELECT * FROM listed
), elems AS (
    SELECT scenario_id, currency, origin_dt, horizon_months, lower(trim(name)) AS param, pos,
           TRY_CAST(json_extract_string(arr, '$[' || pos || ']') AS DOUBLE) AS value
    FROM params, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS u(pos)
), long AS (
    SELECT scenario_id, currency, param, CAST(last_day(origin_dt + CAST(pos + 1 AS INTEGER) * INTERVAL 1 MONTH) AS DATE) AS report_dt,
           value
    FROM elems WHERE pos < horizon_months
), heads AS (
    SELECT DISTINCT ON (scenario_id, currency) scenario_id, currency, origin_dt FROM raw
), curve AS (
    SELECT l.scenario_id, l.currency, l.report_dt, t.tenor_days,
           max(l.value) FILTER (WHERE l.param = 'ftp_' || t.tenor_days || 'd') AS ftp
    FROM long l, (VALUES (90), (180), (365), (548), (730), (1095)) AS t(tenor_days)
    GROUP BY ALL
), nb AS (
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
, seg_cells AS (
    SELECT report_dt, CASE segment WHEN 'svip' THEN 'vip' ELSE segment END AS segment, option_code, tenor_days, sum(inflow) AS inflow
    FROM shares WHERE segment IN ('mass', 'priv', 'svip') GROUP BY ALL
), cell_shares AS (
    SELECT report_dt AS origin_dt, segment, option_code, tenor_days,
           inflow / nullif(sum(inflow) OVER (PARTITION BY report_dt, segment, option_code), 0) AS tenor_share,
           sum(inflow) OVER (PARTITION BY report_dt, segment, option_code)
             / nullif(sum(inflow) OVER (PARTITION BY report_dt, segment), 0) AS option_share
    FROM seg_cells
), grid_cells AS (
    SELECT c.scenario_id, c.currency, c.report_dt, c.tenor_days, c.ftp, h.origin_dt, s.segment, o.option_code
    FROM curve c JOIN heads h USING (scenario_id, currency),
         (VALUES ('mass'), ('priv'), ('vip')) AS s(segment), (VALUES (0), (1), (2), (3)) AS o(option_code)
)
SELECT x.scenario_id, x.currency, x.report_dt, x.segment,
       sum(coalesce(sh.option_share, 0) * coalesce(sh.tenor_share, 0) * x.ftp) AS ftp
FROM grid_cells x LEFT JOIN cell_shares sh
  ON sh.origin_dt = x.origin_dt AND sh.segment = x.segment AND sh.option_code = x.option_code AND sh.tenor_days = x.tenor_days
GROUP BY x.scenario_id, x.currency, x.report_dt, x.segment
