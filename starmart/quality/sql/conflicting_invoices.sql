-- Invoices whose rows disagree on a header field.
SELECT billing_id, count(*) AS row_count,
       concat_ws(
           ',',
           if(count(DISTINCT sold_at) > 1, 'sold_at', NULL),
           if(count(DISTINCT customer_id) > 1, 'customer_id', NULL),
           if(count(DISTINCT employee_id) > 1, 'employee_id', NULL),
           if(count(DISTINCT branch_id) > 1, 'branch_id', NULL),
           if(count(DISTINCT regexp_replace(upper(rtrim(region, ' ')), '^NORTH$', 'CENTRAL')) > 1, 'region', NULL)
       ) AS fields
FROM (SELECT * FROM billing UNION ALL BY NAME SELECT * FROM billing_history)
WHERE billing_id IS NOT NULL
GROUP BY billing_id
HAVING fields <> ''
