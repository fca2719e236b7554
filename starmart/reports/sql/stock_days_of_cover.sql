-- Monthly sales against issues and closing stock.
-- uses: stock_movements, merged_sales_lines
WITH
moves AS (
    SELECT *, date_trunc('month', movement_date)::DATE AS month_start FROM stock_movements WHERE variation IS NOT NULL
),
months AS (
    SELECT product_id, month_start, coalesce(sold, 0)::BIGINT AS sold, coalesce(issued, 0)::DECIMAL(18, 2) AS issued
    FROM (SELECT product_id, month_start, -sum(least(variation, 0)) AS issued FROM moves GROUP BY ALL)
    FULL JOIN (
        SELECT product_id, date_trunc('month', sold_at)::DATE AS month_start, sum(quantity) AS sold
        FROM merged_sales_lines
        GROUP BY ALL
    ) USING (product_id, month_start)
    WHERE product_id IS NOT NULL AND month_start IS NOT NULL
)
SELECT *, (issued - sold)::DECIMAL(18, 2) AS unexplained,
       if(sold > 0, (greatest(closing_stock, 0) * day(last_day(month_start)))::DOUBLE / sold, NULL) AS days_of_cover
FROM (
    SELECT *, (
        SELECT coalesce(sum(variation), 0) FROM moves
        WHERE moves.product_id = months.product_id AND coalesce(moves.month_start <= months.month_start, true)
    )::DECIMAL(18, 2) AS closing_stock
    FROM months
)
