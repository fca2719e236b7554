-- The stock fact with its calendar and product attributes.
-- uses: fact_stock, dim_date, dim_product
SELECT product_id, calendar_date, year, quarter, is_weekend, is_holiday, description, category, capacity_ml,
       max_movement, closing_stock,
       (closing_stock::DECIMAL(28, 2) * capacity_ml * 0.001)::DECIMAL(18, 2) AS closing_litres
FROM fact_stock
JOIN dim_date USING (date_sk)
JOIN dim_product USING (product_id)
