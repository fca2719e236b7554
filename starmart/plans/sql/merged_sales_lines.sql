-- One row per invoice, customer, employee and product over both sales systems.
SELECT billing_id, customer_id, employee_id, product_id,
       min(sold_at) AS sold_at,
       sum(quantity)::BIGINT AS quantity,
       min(branch_id) AS branch_id,
       first(region ORDER BY upper(rtrim(region, ' ')) NULLS LAST, region) AS region
FROM (
    SELECT * EXCLUDE (id), -1 AS branch_id, 'N/A' AS region FROM billing_history
    UNION ALL BY NAME
    SELECT * REPLACE (if(upper(rtrim(region, ' ')) = 'NORTH', 'Central', region) AS region)
    FROM billing JOIN billing_detail USING (billing_id)
)
WHERE billing_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
