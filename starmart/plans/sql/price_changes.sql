-- The highest readable price per product and instant.
SELECT product_id, valid_from, max(price) AS price
FROM (
    SELECT TRY_CAST(regexp_extract(product_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
           TRY_CAST(regexp_extract(valid_from, '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1) AS TIMESTAMP)
               AS valid_from,
           TRY_CAST(regexp_extract(price, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS price
    FROM prices
)
WHERE product_id IS NOT NULL AND valid_from IS NOT NULL
GROUP BY ALL
