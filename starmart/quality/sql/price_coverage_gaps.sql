-- The dated lines without a usable price, by product and cause.
-- uses: priced_sales_lines, price_changes
SELECT line.product_id,
       CASE WHEN line.product_id NOT IN (SELECT product_id FROM price_changes) THEN 'no_price'
            WHEN price_from IS NULL THEN 'before_first_price' ELSE 'unreadable_price' END AS cause,
       count(*) AS line_count, count(DISTINCT billing_id) AS invoice_count,
       sum(coalesce(quantity, 0))::BIGINT AS quantity,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM priced_sales_lines line
LEFT JOIN price_changes change ON change.product_id = line.product_id AND change.valid_from = line.price_from
WHERE sold_at IS NOT NULL AND change.price IS NULL
GROUP BY 1, 2
