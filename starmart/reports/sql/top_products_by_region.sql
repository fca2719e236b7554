-- The five products with the highest revenue per year and region.
-- uses: priced_sales_lines
SELECT year, region, (row_number() OVER (PARTITION BY year, region ORDER BY gross_amount DESC, product_id))::INT
           AS position,
       product_id, quantity, gross_amount,
       gross_amount::DOUBLE / nullif(sum(gross_amount) OVER (PARTITION BY year, region), 0)::DOUBLE AS share
FROM (
    SELECT year(sold_at)::INT AS year, coalesce(nullif(upper(trim(region, ' ')), ''), 'N/A') AS region, product_id,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) AS gross_amount
    FROM priced_sales_lines
    WHERE sold_at IS NOT NULL
    GROUP BY 1, 2, 3
)
QUALIFY position <= 5
