-- Scenario payloads (keyed object, list of name/values, or either wrapped in a JSON string; bare NaN)
-- as one row per scenario, currency, lower-cased parameter and month-end of a parsed element.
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
)
SELECT scenario_id, currency, param, CAST(last_day(origin_dt + CAST(pos + 1 AS INTEGER) * INTERVAL 1 MONTH) AS DATE) AS report_dt,
       value
FROM elems WHERE pos < horizon_months
