-- Ids with the same postal code and birth date whose names are at most two edits apart.
-- DuckDB counts edits in bytes, so the letters of each pair are first mapped to one byte each.
-- uses: customer_records
WITH named AS (
    SELECT DISTINCT customer_id, zip_code, birth_date, regexp_replace(upper(full_name), ' +', ' ', 'g') AS name
    FROM customer_records
)
SELECT customer_a, customer_b, min(edits)::INT AS distance
FROM (
    SELECT customer_a, customer_b,
           levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes)) AS edits
    FROM (
        SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name AS name_a, b.name AS name_b,
               array_to_string(list_sort(list_distinct(string_split(a.name || b.name, ''))), '') AS letters,
               array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
        FROM named a
        JOIN named b ON a.zip_code = b.zip_code AND a.birth_date = b.birth_date AND a.customer_id < b.customer_id
    )
)
WHERE edits <= 2
GROUP BY ALL
