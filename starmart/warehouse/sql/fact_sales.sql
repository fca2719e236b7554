-- The sales fact with the ids behind its keys.
-- uses: screened_sales, dim_employee, dim_geography
SELECT billing_id, product_id, customer_id,
       coalesce(seller.employee_id, '536871149') AS employee_id, coalesce(area.name, 'N/A') AS region,
       (sale_date - DATE '1999-12-31')::INT AS date_sk, product_sk, customer_sk,
       coalesce(employee_sk, -1) AS employee_sk, coalesce(area.geography_sk, -1) AS geography_sk,
       if(branch_id IN (1, 2), branch_id, -1) AS branch_sk,
       quantity, litres, gross_amount, invoice_total, discount_pct, invoice_discount, invoice_net
FROM screened_sales sale
LEFT JOIN dim_employee seller ON seller.employee_id = sale.employee_id
LEFT JOIN (SELECT upper(region) AS name, min(geography_sk) AS geography_sk FROM dim_geography GROUP BY ALL) area
       ON area.name = upper(rtrim(sale.region, ' '))
WHERE reason IS NULL
