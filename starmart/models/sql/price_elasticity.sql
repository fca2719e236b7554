-- Per product, the regression of log quantity on log price.
-- uses: priced_sales_lines
SELECT product_id, count(*) AS line_count, count(DISTINCT unit_price) AS price_count,
       regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
       regr_r2(ln(quantity), ln(unit_price)) AS r_squared
FROM priced_sales_lines
WHERE quantity > 0 AND unit_price > 0
GROUP BY product_id
HAVING line_count >= 30 AND price_count > 1 AND count(DISTINCT quantity) > 1
