-- The staged movements in their real types.
SELECT TRY_CAST(regexp_extract(product_code, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
       try_strptime(regexp_extract(moved_at, '^ *(\d\d/\d\d/\d{4})', 1), '%m/%d/%Y')::DATE AS movement_date,
       variation
FROM stock
