WITH entries AS (
    SELECT DISTINCT ON (entry_id) *, UPPER(TRIM(product_group, ' ')) AS grp, UPPER(TRIM(product_code, ' ')) AS code,
        COALESCE(UPPER(TRIM(currency, ' ')), 'RUB') AS money
    FROM ledger_entries
    WHERE NOT deleted
)
SELECT entry_id, CAST(last_day(entry_ts) AS DATE) AS report_dt, CASE money WHEN 'RUR' THEN 'RUB' ELSE money END AS currency,
    CASE WHEN grp LIKE 'DEPOSIT%' THEN 'deposits' WHEN code LIKE 'SAV%' OR grp LIKE 'SAVINGS%' THEN 'savings' ELSE 'current' END AS product,
    CASE WHEN grp LIKE 'DEPOSIT%' THEN 1 WHEN code LIKE 'SAV%' THEN 2 WHEN grp LIKE 'SAVINGS%' THEN 3 END AS rule_no,
    sign * amount AS interest
FROM entries
