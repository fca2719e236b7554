-- Runs of consecutive days without stock.
-- uses: stock_calendar
SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
       min(closing_stock) AS lowest_stock, bool_or(day = horizon) AS ongoing
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY product_id ORDER BY day))::INT AS spell
    FROM stock_calendar
    WHERE day BETWEEN first_moved AND horizon AND closing_stock <= 0
)
GROUP BY product_id, spell
