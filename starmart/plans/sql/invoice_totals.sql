-- Each invoice with its gross total.
-- uses: priced_sales_lines
SELECT billing_id, min(sold_at) AS sold_at, min(customer_id) AS customer_id, min(branch_id) AS branch_id,
       count(*) AS line_count, sum(gross_amount)::DECIMAL(18, 2) AS invoice_total
FROM priced_sales_lines
GROUP BY billing_id
