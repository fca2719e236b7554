-- Daily units per product with trailing sums and customers.
-- uses: merged_sales_lines
SELECT DISTINCT product_id, sale_date,
       (sum(units) OVER (PARTITION BY product_id, sale_date))::BIGINT AS quantity,
       (sum(units) OVER one_week)::BIGINT AS quantity_7d,
       (sum(units) OVER four_weeks)::BIGINT AS quantity_28d,
       count(DISTINCT customer_id) OVER four_weeks AS customers_28d
FROM (
    SELECT *, sold_at::DATE AS sale_date, coalesce(quantity, 0) AS units
    FROM merged_sales_lines
    WHERE sold_at IS NOT NULL
)
WINDOW one_week AS (PARTITION BY product_id ORDER BY sale_date RANGE INTERVAL 6 DAY PRECEDING),
       four_weeks AS (PARTITION BY product_id ORDER BY sale_date RANGE INTERVAL 27 DAY PRECEDING)
