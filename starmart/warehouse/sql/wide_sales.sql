-- The sales fact with the attributes of its dimensions.
-- uses: fact_sales, dim_date, dim_product, dim_customer, dim_employee
SELECT billing_id, sale.product_id, calendar_date, is_weekend, is_holiday,
       product.category, is_diet, container_type,
       sale.customer_id, customer_type, buyer.region AS customer_region,
       sale.employee_id, seller.category AS employee_category, age_band,
       sale.region AS sale_region,
       CASE branch_sk WHEN 1 THEN 'Retail' WHEN 2 THEN 'Wholesale' ELSE 'N/A' END AS branch_type,
       quantity, litres, gross_amount, discount_pct
FROM fact_sales sale
JOIN dim_date USING (date_sk)
JOIN dim_product product USING (product_sk)
JOIN dim_customer buyer USING (customer_sk)
JOIN dim_employee seller USING (employee_sk)
