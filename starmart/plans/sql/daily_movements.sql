-- The largest movement and the net of all movements per product and day.
-- uses: stock_movements
SELECT product_id, movement_date, max(variation) AS max_movement, sum(variation)::DECIMAL(18, 2) AS net_movement
FROM stock_movements
GROUP BY ALL
