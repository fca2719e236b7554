-- Customers by descending revenue, classed by the share of those before them.
-- uses: priced_sales_lines
SELECT * EXCLUDE (total),
       CASE WHEN cumulative_amount - gross_amount < total * 0.80 THEN 'A'
            WHEN cumulative_amount - gross_amount < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS position,
           (sum(gross_amount) OVER ranking)::DECIMAL(18, 2) AS cumulative_amount,
           sum(gross_amount) OVER () AS total
    FROM (
        SELECT customer_id, sum(gross_amount)::DECIMAL(18, 2) AS gross_amount
        FROM priced_sales_lines
        WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY customer_id
    )
    WHERE gross_amount > 0
    WINDOW ranking AS (ORDER BY gross_amount DESC, customer_id)
)
