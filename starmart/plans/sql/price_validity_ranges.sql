-- Each price with the end of its validity and the price before it.
-- uses: price_changes
SELECT product_id, valid_from, lead(valid_from) OVER history AS valid_to, price,
       lag(price) OVER history AS previous_price
FROM price_changes
WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
