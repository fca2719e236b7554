-- Each product's yearly change in revenue as a volume and a price effect.
-- The volume effect is cut to tenths of a cent in integers, which leaves its rounding exact.
-- uses: priced_sales_lines
WITH yearly AS (
    SELECT product_id, year(sold_at)::INT AS year,
           sum(quantity)::BIGINT AS quantity, sum(gross_amount)::DECIMAL(18, 2) AS gross_amount
    FROM priced_sales_lines
    WHERE quantity > 0 AND unit_price > 0
    GROUP BY 1, 2
)
SELECT y.*, earlier.quantity AS prior_quantity, earlier.gross_amount AS prior_gross,
       (
           ((y.quantity - prior_quantity) * (prior_gross::DECIMAL(28, 2) * 1000)::HUGEINT // prior_quantity)::BIGINT
           * 0.001
       )::DECIMAL(18, 2) AS volume_effect,
       (y.gross_amount - prior_gross - volume_effect)::DECIMAL(18, 2) AS price_effect
FROM yearly y
JOIN yearly earlier ON earlier.product_id = y.product_id AND earlier.year = y.year - 1
