-- The three unknown members with the sales booked to them.
-- uses: fact_sales
SELECT 'dim_employee' AS table_name, '536871149' AS natural_key,
       count(*) AS sales_rows, coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) AS gross_amount
FROM fact_sales WHERE employee_sk = -1
UNION ALL
SELECT 'dim_geography', 'N/A', count(*), coalesce(sum(gross_amount), 0)::DECIMAL(18, 2)
FROM fact_sales WHERE geography_sk = -1
UNION ALL
SELECT 'dim_branch', '-1', count(*), coalesce(sum(gross_amount), 0)::DECIMAL(18, 2)
FROM fact_sales WHERE branch_sk = -1
