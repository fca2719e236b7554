-- Key values held by more than one row.
-- uses: merged_sales_lines
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT cells) AS distinct_rows
FROM (
    SELECT 'billing', billing_id::VARCHAR, [UNPACK(COLUMNS(*)::VARCHAR)] FROM billing
    UNION ALL SELECT 'billing_history', id::VARCHAR, [UNPACK(COLUMNS(*)::VARCHAR)] FROM billing_history
    UNION ALL SELECT 'employees', trim(employee_id, ' '), [*COLUMNS(*)] FROM employees
    UNION ALL SELECT 'customers', trim(customer_id, ' '), [*COLUMNS(*)] FROM customers_retail
    UNION ALL SELECT 'customers', trim(customer_id, ' '), [*COLUMNS(*)] FROM customers_wholesale
    UNION ALL
    SELECT 'products', TRY_CAST(regexp_extract(product_code, '^ *([+-]?\d+) *$', 1) AS BIGINT)::VARCHAR, [*COLUMNS(*)]
    FROM products
    UNION ALL
    SELECT 'sales', billing_id || '|' || product_id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM merged_sales_lines WHERE sold_at IS NOT NULL
) keyed (table_name, key_value, cells)
WHERE key_value <> ''
GROUP BY ALL
HAVING count(*) > 1
