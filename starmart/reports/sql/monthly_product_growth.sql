-- Monthly revenue per product against earlier months.
-- uses: priced_sales_lines
WITH monthly AS (
    SELECT product_id, date_trunc('month', sold_at)::DATE AS month_start,
           coalesce(sum(gross_amount), 0)::DECIMAL(18, 2) AS gross_amount
    FROM priced_sales_lines
    WHERE sold_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*,
       (sum(m.gross_amount) OVER this_year)::DECIMAL(18, 2) AS year_to_date,
       last_month.gross_amount AS prior_month, last_year.gross_amount AS prior_year,
       if(prior_year > 0, (m.gross_amount - prior_year)::DOUBLE / prior_year::DOUBLE, NULL) AS yearly_growth
FROM monthly m
LEFT JOIN monthly last_month
       ON last_month.product_id = m.product_id AND last_month.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN monthly last_year
       ON last_year.product_id = m.product_id AND last_year.month_start + INTERVAL 1 YEAR = m.month_start
WINDOW this_year AS (PARTITION BY m.product_id, year(m.month_start) ORDER BY m.month_start)
