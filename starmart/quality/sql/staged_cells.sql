-- Every value of every staging table as text, one row each.
SELECT table_name, unnest(names) AS column_name, unnest(cells) AS cell, true AS is_row
FROM (
    SELECT 'billing_history', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM billing_history
    UNION ALL SELECT 'billing', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM billing
    UNION ALL SELECT 'billing_detail', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM billing_detail
    UNION ALL SELECT 'stock', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM stock
    UNION ALL SELECT 'prices', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM prices
    UNION ALL SELECT 'discounts', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM discounts
    UNION ALL SELECT 'products', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM products
    UNION ALL SELECT 'customers_retail', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM customers_retail
    UNION ALL SELECT 'customers_wholesale', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM customers_wholesale
    UNION ALL SELECT 'employees', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM employees
    UNION ALL SELECT 'regions', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM regions
    UNION ALL SELECT 'holidays', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM holidays
) all_rows (table_name, names, cells)
