-- Each merged line at the price in force when it was sold.
-- uses: merged_sales_lines, price_changes
SELECT line.*,
       change.valid_from AS price_from,
       coalesce(change.price, 0)::DECIMAL(18, 2) AS unit_price,
       (line.quantity * unit_price)::DECIMAL(18, 2) AS gross_amount
FROM merged_sales_lines line
ASOF LEFT JOIN price_changes change ON line.product_id = change.product_id AND line.sold_at >= change.valid_from
