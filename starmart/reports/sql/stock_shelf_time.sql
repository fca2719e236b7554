-- The overlap of each day's received units with each day's issued units, both counted in day order.
-- An endless undated receipt and issue take up whatever is left over.
-- uses: stock_movements
WITH
flows AS (
    SELECT product_id, sign(variation) AS direction, movement_date AS day, sum(abs(variation)) AS units
    FROM stock_movements
    WHERE movement_date IS NOT NULL AND variation <> 0
    GROUP BY ALL
),
spans AS (
    SELECT *, sum(units) OVER (PARTITION BY product_id, direction ORDER BY day NULLS LAST) AS high, high - units AS low
    FROM (SELECT * FROM flows UNION ALL SELECT DISTINCT product_id, unnest([1, -1]), NULL, 10000000000000000 FROM flows)
)
SELECT receipt.product_id, receipt.day AS received_on, issue.day AS issued_on,
       (least(receipt.high, issue.high) - greatest(receipt.low, issue.low))::DECIMAL(18, 2) AS units,
       (issue.day - receipt.day)::INT AS shelf_days
FROM spans receipt
JOIN spans issue ON issue.product_id = receipt.product_id AND issue.low < receipt.high AND receipt.low < issue.high
WHERE receipt.direction = 1 AND issue.direction = -1 AND coalesce(receipt.day, issue.day) IS NOT NULL
