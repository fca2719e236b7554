-- The sales lines that cannot enter the fact.
-- uses: screened_sales
SELECT billing_id, product_id, customer_id, employee_id, sale_date, quantity, litres, gross_amount, reason
FROM screened_sales
WHERE reason IS NOT NULL
