-- The rows, different rows and rows with a null of each staging table.
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_rows,
       coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS rows_with_null
FROM unnest([
    'billing_history', 'billing', 'billing_detail', 'prices', 'discounts', 'products',
    'customers_retail', 'customers_wholesale', 'employees', 'regions', 'holidays', 'stock'
]) staged (table_name)
LEFT JOIN (
    SELECT table_name, count(*) AS copies, list_count(cells) < len(cells) AS has_null
    FROM (
        SELECT 'billing_history', [UNPACK(COLUMNS(*)::VARCHAR)] FROM billing_history
        UNION ALL SELECT 'billing', [UNPACK(COLUMNS(*)::VARCHAR)] FROM billing
        UNION ALL SELECT 'billing_detail', [UNPACK(COLUMNS(*)::VARCHAR)] FROM billing_detail
        UNION ALL SELECT 'prices', [UNPACK(COLUMNS(*)::VARCHAR)] FROM prices
        UNION ALL SELECT 'discounts', [UNPACK(COLUMNS(*)::VARCHAR)] FROM discounts
        UNION ALL SELECT 'products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM products
        UNION ALL SELECT 'customers_retail', [UNPACK(COLUMNS(*)::VARCHAR)] FROM customers_retail
        UNION ALL SELECT 'customers_wholesale', [UNPACK(COLUMNS(*)::VARCHAR)] FROM customers_wholesale
        UNION ALL SELECT 'employees', [UNPACK(COLUMNS(*)::VARCHAR)] FROM employees
        UNION ALL SELECT 'regions', [UNPACK(COLUMNS(*)::VARCHAR)] FROM regions
        UNION ALL SELECT 'holidays', [UNPACK(COLUMNS(*)::VARCHAR)] FROM holidays
        UNION ALL SELECT 'stock', [UNPACK(COLUMNS(*)::VARCHAR)] FROM stock
    ) all_rows (table_name, cells)
    GROUP BY table_name, cells
) USING (table_name)
GROUP BY table_name
