-- The stock fact with the day and the product behind its keys.
-- uses: processed_stock, dim_product
SELECT (movement_date - DATE '1999-12-31')::INT AS date_sk, product_sk, movement_date, product_id, max_movement,
       closing_stock
FROM processed_stock
JOIN dim_product USING (product_id)
WHERE year(movement_date) BETWEEN 2000 AND 2099 AND max_movement IS NOT NULL AND closing_stock IS NOT NULL
