-- Monthly signed interest postings by product, customer segment at posting time, and currency.
WITH e AS (SELECT * FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) WHERE NOT deleted),
p AS (SELECT customer_id, valid_from, valid_to, segment_code FROM party_versions WHERE NOT deleted)
SELECT CAST(last_day(e.entry_ts) AS DATE) AS report_dt, upper(trim(e.product_group)) AS product,
       CAST(coalesce(p.segment_code, 0) AS INTEGER) AS segment_code,
       coalesce(CASE WHEN upper(trim(e.currency)) = 'RUR' THEN 'RUB' ELSE upper(trim(e.currency)) END, 'RUB') AS currency,
       sum(e.sign * e.amount) AS interest, CAST(count(*) AS BIGINT) AS entries
FROM e LEFT JOIN p ON e.customer_id = p.customer_id AND e.entry_ts BETWEEN p.valid_from AND p.valid_to
GROUP BY ALL
