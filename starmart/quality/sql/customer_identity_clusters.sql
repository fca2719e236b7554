-- Each id with the least id and the number of ids that it can reach through matching records.
-- uses: customer_records
WITH RECURSIVE
named AS (SELECT *, regexp_replace(upper(full_name), ' +', ' ', 'g') AS name FROM customer_records),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM named a JOIN named b ON a.name = b.name AND (a.birth_date = b.birth_date OR a.zip_code = b.zip_code)
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM named
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS master_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
