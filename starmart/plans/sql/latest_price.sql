-- The price list at the start of 2009.
-- uses: price_changes
SELECT product_id, valid_from, price
FROM price_changes
WHERE valid_from <= TIMESTAMP '2009-01-01'
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY product_id)
