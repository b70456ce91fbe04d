-- Last pricing date: close minus term for renewed contracts closing before 2030, else opening.
WITH c AS (SELECT DISTINCT ON (contract_id) * FROM deposit_contracts)
SELECT contract_id,
       coalesce(date_diff('day', open_dt, last_renewal_dt) > 10, false) AS renewed,
       CASE WHEN coalesce(date_diff('day', open_dt, last_renewal_dt) > 10, false) AND plan_close_dt < DATE '2030-01-01'
            THEN CAST(plan_close_dt - CAST(term_days AS INTEGER) AS DATE) ELSE open_dt END AS repriced_dt
FROM c
