-- The sales fact for every combination of four attributes.
-- uses: wide_sales
SELECT year, region, branch_type, category, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       sum(litres)::DECIMAL(18, 2) AS litres, sum(gross_amount)::DECIMAL(18, 2) AS gross_amount
FROM (SELECT *, year(calendar_date)::INT AS year, sale_region AS region FROM wide_sales)
GROUP BY CUBE (year, region, branch_type, category)
HAVING count(*) > 0
