-- The units of each product in both systems, for the invoices that both hold.
SELECT billing_id, product_id, history_quantity, current_quantity,
       CASE WHEN current_quantity IS NULL THEN 'history_only' WHEN history_quantity IS NULL THEN 'current_only'
            WHEN history_quantity = current_quantity THEN 'equal' ELSE 'different' END AS status
FROM (
    SELECT billing_id, product_id, sum(coalesce(quantity, 0))::BIGINT AS history_quantity
    FROM billing_history
    GROUP BY ALL
)
FULL JOIN (
    SELECT billing_id, product_id, sum(coalesce(quantity, 0))::BIGINT AS current_quantity
    FROM billing_detail
    GROUP BY ALL
) USING (billing_id, product_id)
WHERE product_id IS NOT NULL
  AND billing_id IN (SELECT billing_id FROM billing_history WHERE product_id IS NOT NULL)
  AND billing_id IN (SELECT billing_id FROM billing_detail WHERE product_id IS NOT NULL)
