-- The shares of diet drinks and cans per quarter and category, now and a year earlier.
-- uses: merged_sales_lines, dim_product
WITH mix AS (
    SELECT *, diet_quantity / nullif(quantity, 0) AS diet_share, can_quantity / nullif(quantity, 0) AS can_share
    FROM (
        SELECT year(sold_at)::INT AS year, quarter(sold_at)::INT AS quarter, category,
               coalesce(sum(line.quantity), 0)::BIGINT AS quantity,
               coalesce(sum(line.quantity) FILTER (is_diet), 0)::BIGINT AS diet_quantity,
               coalesce(sum(line.quantity) FILTER (container_type = 'Can'), 0)::BIGINT AS can_quantity,
               coalesce(sum(line.quantity) FILTER (container_type = 'Bottle'), 0)::BIGINT AS bottle_quantity
        FROM merged_sales_lines line
        JOIN dim_product USING (product_id)
        WHERE sold_at IS NOT NULL
        GROUP BY 1, 2, 3
    )
)
SELECT mix.*, earlier.diet_share AS prior_diet_share, earlier.can_share AS prior_can_share
FROM mix
LEFT JOIN mix earlier ON earlier.year = mix.year - 1 AND earlier.quarter = mix.quarter
    AND earlier.category = mix.category
