-- Deposit tenor within 25 days of each contract's term, or null.
SELECT contract_id, term_days,
       CAST(CASE WHEN abs(90 - term_days) < 25 THEN 90 WHEN abs(180 - term_days) < 25 THEN 180
                 WHEN abs(365 - term_days) < 25 THEN 365 WHEN abs(548 - term_days) < 25 THEN 548
                 WHEN abs(730 - term_days) < 25 THEN 730 WHEN abs(1095 - term_days) < 25 THEN 1095 END AS INTEGER) AS tenor_days
FROM (SELECT DISTINCT ON (contract_id) * FROM deposit_contracts)
