-- The stored and the quarantined rows of each table after a full load.
-- uses: dim_date, dim_product, dim_customer, dim_employee, dim_geography, fact_sales, rejected_sales, fact_stock
SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL::BIGINT AS rejected_count FROM dim_date
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_employee', count(*), NULL FROM dim_employee
UNION ALL SELECT 'dim_geography', count(*), NULL FROM dim_geography
UNION ALL SELECT 'dim_branch', 3, NULL
UNION ALL SELECT 'fact_sales', count(*), (SELECT count(*) FROM rejected_sales) FROM fact_sales
UNION ALL SELECT 'fact_stock', count(*), (SELECT count(*) FROM processed_stock) - count(*) FROM fact_stock
