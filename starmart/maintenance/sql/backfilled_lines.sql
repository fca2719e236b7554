-- The merged lines, with the customer's home region wherever the region was N/A.
-- uses: merged_sales_lines, dim_customer
SELECT line.* REPLACE (coalesce(home.region, line.region) AS region), home.region IS NOT NULL AS backfilled
FROM merged_sales_lines line
LEFT JOIN dim_customer home ON home.customer_id = if(line.region = 'N/A', line.customer_id::VARCHAR, NULL)
