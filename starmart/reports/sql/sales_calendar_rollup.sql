-- Sales at five levels of the calendar.
-- uses: priced_sales_lines
SELECT ['month', 'quarter', 'semester', 'year', 'all'][bit_count(grouping(year, semester, quarter, month)) + 1]
           AS level,
       year, semester, quarter, month,
       count(*) AS line_count, count(DISTINCT billing_id) AS invoice_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) AS gross_amount
FROM (
    SELECT *, year(sold_at)::INT AS year, if(month(sold_at) <= 6, 1, 2) AS semester,
           quarter(sold_at)::INT AS quarter, month(sold_at)::INT AS month
    FROM priced_sales_lines
    WHERE sold_at IS NOT NULL
)
GROUP BY ROLLUP (year, semester, quarter, month)
HAVING count(*) > 0
