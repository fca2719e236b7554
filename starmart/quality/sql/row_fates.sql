-- What becomes of the raw rows of each sales feed.
SELECT feed, fate, count(*) AS row_count, sum(units)::BIGINT AS raw_quantity,
       sum(if(fate IN ('kept', 'repeated_header'), units * headers, 0))::BIGINT AS counted_quantity
FROM (
    SELECT feed, headers, coalesce(quantity, 0) AS units,
           CASE WHEN billing_id IS NULL THEN 'no_invoice_id' WHEN product_id IS NULL THEN 'no_product'
                WHEN headers = 0 THEN 'no_header' WHEN headers > 1 THEN 'repeated_header' ELSE 'kept' END AS fate
    FROM (
        SELECT 'history' AS feed, billing_id, product_id, quantity, 1 AS headers FROM billing_history
        UNION ALL
        SELECT 'current', billing_id, product_id, quantity,
               (SELECT count(*) FROM billing WHERE billing_id = line.billing_id)
        FROM billing_detail line
    )
)
GROUP BY feed, fate
