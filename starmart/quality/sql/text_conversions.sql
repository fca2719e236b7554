-- The null, readable and unreadable values of each staged text column that becomes a number or a date.
-- uses: staged_cells
SELECT table_name, column_name, count(is_row) - count(cell) AS null_count,
       count(cell) FILTER (readable) AS readable_count,
       count(cell) FILTER (NOT readable) AS unreadable_count, min(cell) FILTER (NOT readable) AS least_unreadable
FROM (
    SELECT *, CASE kind
        WHEN 'integer' THEN TRY_CAST(regexp_extract(cell, '^ *([+-]?\d+) *$', 1) AS BIGINT) IS NOT NULL
        WHEN 'amount' THEN TRY_CAST(regexp_extract(cell, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) IS NOT NULL
        WHEN 'percent' THEN TRY_CAST(regexp_extract(cell, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(5, 2)) IS NOT NULL
        WHEN 'day' THEN try_strptime(regexp_extract(cell, '^ *(\d\d/\d\d/\d{4})', 1), '%m/%d/%Y') IS NOT NULL
        ELSE TRY_CAST(regexp_extract(cell, '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1) AS TIMESTAMP) IS NOT NULL
    END AS readable
    FROM (VALUES
        ('stock', 'product_code', 'integer'), ('stock', 'moved_at', 'day'),
        ('products', 'product_code', 'integer'),
        ('prices', 'product_id', 'integer'), ('prices', 'valid_from', 'time'), ('prices', 'price', 'amount'),
        ('discounts', 'valid_from', 'time'), ('discounts', 'valid_until', 'time'),
        ('discounts', 'min_total', 'amount'), ('discounts', 'percentage', 'percent'),
        ('holidays', 'holiday_date', 'time'),
        ('employees', 'employment_date', 'time'), ('employees', 'birth_date', 'time'),
        ('customers_retail', 'birth_date', 'time'), ('customers_wholesale', 'birth_date', 'time')
    ) audited (table_name, column_name, kind)
    LEFT JOIN staged_cells USING (table_name, column_name)
)
GROUP BY table_name, column_name
