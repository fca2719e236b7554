-- Litres per year, customer type, age band and category.
-- uses: wide_sales, dim_customer
SELECT year(calendar_date)::INT AS year, customer_type,
       CASE WHEN birth_date IS NULL OR birth_date > calendar_date THEN 'N/A'
            WHEN age < 30 THEN 'Under 30' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
            ELSE '50+' END AS age_band,
       category, count(DISTINCT customer_id) AS customer_count,
       sum(sale.litres)::DECIMAL(18, 2) AS litres, sum(gross_amount)::DECIMAL(18, 2) AS gross_amount,
       sum(sale.litres)::DOUBLE / customer_count AS litres_per_customer
FROM (
    SELECT wide_sales.* EXCLUDE (age_band), birth_date,
           (strftime(calendar_date, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 10000 AS age
    FROM wide_sales
    JOIN dim_customer USING (customer_id)
) sale
GROUP BY 1, 2, 3, 4
