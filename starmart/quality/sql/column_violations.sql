-- The missing and the overlong values of each staged column that the warehouse has a rule for.
-- uses: staged_cells
SELECT table_name, column_name, count(is_row) AS row_count,
       count(is_row) FILTER (is_required AND coalesce(trim(cell, ' '), '') = '') AS missing_count,
       count(is_row) FILTER (length(trim(cell, ' ')) > width) AS too_long_count
FROM (
    SELECT table_name, unnest(columns) AS column_name, is_required, width
    FROM (VALUES
        ('customers_retail', ['customer_id'], true, 50),
        ('customers_retail', ['full_name'], true, 100),
        ('customers_retail', ['city', 'state', 'zip_code'], false, 100),
        ('customers_wholesale', ['customer_id'], true, 50),
        ('customers_wholesale', ['full_name'], true, 100),
        ('customers_wholesale', ['city', 'state', 'zip_code'], false, 100),
        ('employees', ['employee_id'], true, 50),
        ('employees', ['full_name'], true, 100),
        ('employees', ['gender'], false, 10),
        ('employees', ['category', 'education_level'], false, 50),
        ('products', ['product_code'], true, NULL),
        ('products', ['description', 'packaging'], true, 100),
        ('regions', ['region', 'state', 'city'], true, 100),
        ('regions', ['zip_code'], false, 100),
        ('billing_history', ['billing_id', 'sold_at', 'customer_id', 'product_id', 'quantity'], true, NULL),
        ('billing', ['billing_id', 'sold_at', 'customer_id'], true, NULL),
        ('billing_detail', ['billing_id', 'product_id', 'quantity'], true, NULL),
        ('stock', ['product_code', 'moved_at', 'variation'], true, NULL)
    ) rules (table_name, columns, is_required, width)
)
LEFT JOIN staged_cells USING (table_name, column_name)
GROUP BY table_name, column_name
