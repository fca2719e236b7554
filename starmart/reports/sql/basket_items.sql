-- The different products of each invoice, over both systems.
SELECT billing_id, product_id
FROM (SELECT billing_id, product_id FROM billing_history UNION SELECT billing_id, product_id FROM billing_detail)
WHERE billing_id IS NOT NULL AND product_id IS NOT NULL
