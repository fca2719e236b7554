-- The unused numbers between each invoice and the one before it, and whether no system holds both of those.
SELECT lag(billing_id) OVER by_number + 1 AS first_missing, billing_id - 1 AS last_missing,
       billing_id - first_missing AS gap_size,
       NOT list_has_any(systems, lag(systems) OVER by_number) AS between_systems
FROM (
    SELECT billing_id, list(system) AS systems
    FROM (SELECT billing_id, 'current' AS system FROM billing UNION SELECT billing_id, 'history' FROM billing_history)
    GROUP BY billing_id
)
WINDOW by_number AS (ORDER BY billing_id)
QUALIFY gap_size > 0
