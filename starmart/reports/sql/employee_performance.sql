-- Yearly sales per employee, ranked within the job category.
-- uses: priced_sales_lines, dim_employee
SELECT *, (rank() OVER (PARTITION BY year, category ORDER BY gross_amount DESC))::INT AS category_rank
FROM (
    SELECT year(sold_at)::INT AS year, seller.employee_id, seller.category, seller.gender, seller.age_band,
           seller.tenure_years,
           count(DISTINCT billing_id) AS invoice_count, count(DISTINCT customer_id) AS customer_count,
           coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) AS gross_amount
    FROM priced_sales_lines line
    LEFT JOIN dim_employee listed ON listed.employee_id = line.employee_id::VARCHAR
    JOIN dim_employee seller ON seller.employee_sk = coalesce(listed.employee_sk, -1)
    WHERE sold_at IS NOT NULL
    GROUP BY ALL
)
