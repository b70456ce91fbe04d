-- Highest offered rate per option, per segment and overall, with the best rate open to each segment
-- from its own and every lower segment's offers.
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
), wide AS (
    SELECT scenario_id, currency, report_dt,
           max(value) FILTER (WHERE param = 'reserve') AS reserve,
           max(value) FILTER (WHERE param = 'insurance') AS insurance,
           max(value) FILTER (WHERE param = 'spread_priv') AS spread_priv,
           max(value) FILTER (WHERE param = 'spread_vip') AS spread_vip,
           max(value) FILTER (WHERE param = 'spread_r0s1') AS spread_r0s1,
           max(value) FILTER (WHERE param = 'spread_r1s0') AS spread_r1s0,
           max(value) FILTER (WHERE param = 'spread_r1s1') AS spread_r1s1
    FROM long GROUP BY ALL
), curve AS (
    SELECT l.scenario_id, l.currency, l.report_dt, t.tenor_days,
           max(l.value) FILTER (WHERE l.param = 'ftp_' || t.tenor_days || 'd') AS ftp,
           max(l.value) FILTER (WHERE l.param = 'margin_' || t.tenor_days || 'd') AS margin
    FROM long l, (VALUES (90), (180), (365), (548), (730), (1095)) AS t(tenor_days)
    GROUP BY ALL
), cells AS (
    SELECT c.*, w.reserve, w.insurance, w.spread_priv, w.spread_vip, w.spread_r0s1, w.spread_r1s0, w.spread_r1s1,
           s.segment, o.option_code
    FROM curve c JOIN wide w USING (scenario_id, currency, report_dt),
         (VALUES ('mass'), ('priv'), ('vip')) AS s(segment), (VALUES (0), (1), (2), (3)) AS o(option_code)
), raw_rate AS (
    SELECT *,
        ftp * (1 - reserve / 100) - margin - insurance
        + CASE segment WHEN 'vip' THEN 0 WHEN 'priv' THEN spread_priv - spread_vip ELSE -spread_vip END
        + CASE option_code WHEN 0 THEN 0 WHEN 1 THEN spread_r0s1 WHEN 2 THEN spread_r1s0 ELSE spread_r1s1 END AS r
    FROM cells
), grid AS (
SELECT scenario_id, currency, report_dt, segment, CAST(option_code AS INTEGER) AS option_code,
       CAST(tenor_days AS INTEGER) AS tenor_days, CASE WHEN r IS NULL THEN NULL ELSE greatest(0, r) END AS rate
FROM raw_rate
), per_option AS (
    SELECT scenario_id, currency, report_dt, 'option' AS level, segment, option_code, max(rate) AS max_rate
    FROM grid GROUP BY ALL
), per_segment AS (
    SELECT scenario_id, currency, report_dt, 'segment' AS level, segment, CAST(NULL AS INTEGER) AS option_code, max(rate) AS max_rate
    FROM grid GROUP BY scenario_id, currency, report_dt, segment
), overall AS (
    SELECT scenario_id, currency, report_dt, 'all' AS level, CAST(NULL AS VARCHAR) AS segment, CAST(NULL AS INTEGER) AS option_code,
           max(rate) AS max_rate
    FROM grid GROUP BY scenario_id, currency, report_dt
), ranked AS (
    SELECT *, max(max_rate) OVER (PARTITION BY scenario_id, currency, report_dt
        ORDER BY CASE segment WHEN 'mass' THEN 0 WHEN 'priv' THEN 1 WHEN 'vip' THEN 2 END
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS available
    FROM per_segment
)
SELECT scenario_id, currency, report_dt, level, segment, option_code, max_rate, CAST(NULL AS DOUBLE) AS available FROM per_option
UNION ALL SELECT scenario_id, currency, report_dt, level, segment, option_code, max_rate, available FROM ranked
UNION ALL SELECT scenario_id, currency, report_dt, level, segment, option_code, max_rate, CAST(NULL AS DOUBLE) FROM overall
