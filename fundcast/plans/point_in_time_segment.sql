-- Each ledger entry with the customer's attributes valid at the entry time.
WITH e AS (SELECT DISTINCT ON (entry_id) entry_id, entry_ts, customer_id FROM ledger_entries),
p AS (SELECT * FROM party_versions WHERE NOT deleted)
SELECT e.entry_id, e.entry_ts, e.customer_id, p.segment_code, p.salary_flag, p.pensioner_flag, upper(trim(p.region)) AS region
FROM e LEFT JOIN p ON e.customer_id = p.customer_id AND e.entry_ts BETWEEN p.valid_from AND p.valid_to
