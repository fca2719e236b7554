-- Both customer files, trimmed, with their type and a real birth date.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(birth_date, '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$') AS TIMESTAMP)::DATE AS birth_date
)
FROM (
    SELECT nullif(trim(COLUMNS(*), ' '), '') AS "\0", 'Retail' AS customer_type FROM customers_retail
    UNION ALL
    SELECT nullif(trim(COLUMNS(*), ' '), '') AS "\0", 'Wholesale' FROM customers_wholesale
)
WHERE customer_id IS NOT NULL
