-- What the checks observe in a sound warehouse.
-- uses: fact_sales, fact_stock
SELECT unnest(['unknown_employee', 'unknown_geography', 'unknown_branch']) AS check_name, 1::BIGINT AS observed
UNION ALL SELECT unnest(['repeated_sales_keys', 'repeated_stock_keys', 'orphan_keys']), 0
UNION ALL SELECT 'sales_rows', count(*) FROM fact_sales
UNION ALL SELECT 'stock_rows', count(*) FROM fact_stock
UNION ALL SELECT 'sales_without_employee', count(*) FROM fact_sales WHERE employee_sk = -1
UNION ALL SELECT 'sales_without_geography', count(*) FROM fact_sales WHERE geography_sk = -1
UNION ALL SELECT 'sales_without_branch', count(*) FROM fact_sales WHERE branch_sk = -1
