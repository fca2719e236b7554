-- Every product's flows and balance on every day, from its first movement through 2011 and the last month
-- with a movement. Opening stock is listed under the null day and keeps a product listed throughout 2011.
-- uses: stock_movements
WITH moves AS (SELECT * FROM stock_movements WHERE product_id IS NOT NULL AND variation IS NOT NULL)
SELECT product_id, movement_date AS day, count(variation) AS movements,
       coalesce(sum(variation) FILTER (variation > 0), 0)::DECIMAL(18, 2) AS received,
       coalesce(-sum(variation) FILTER (variation < 0), 0)::DECIMAL(18, 2) AS issued,
       (sum(sum(variation)) OVER so_far)::DECIMAL(18, 2) AS closing_stock,
       min(if(count(variation) > 0, movement_date, NULL)) OVER (PARTITION BY product_id) AS first_moved,
       (SELECT max(movement_date) FROM moves) AS horizon
FROM (
    SELECT * FROM moves
    UNION ALL
    SELECT product_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE, NULL
    FROM (
        SELECT product_id, min(coalesce(movement_date, DATE '2011-01-01')) AS first_day,
               (SELECT greatest(last_day(max(movement_date)), DATE '2011-12-31') FROM moves) AS last_day
        FROM moves
        GROUP BY product_id
    )
)
GROUP BY product_id, movement_date
WINDOW so_far AS (PARTITION BY product_id ORDER BY movement_date NULLS FIRST)
