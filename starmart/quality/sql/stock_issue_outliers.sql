-- Issues more than ten interquartile ranges above their product's upper quartile.
-- uses: stock_movements
WITH issues AS (SELECT product_id, movement_date, -variation AS units FROM stock_movements WHERE variation < 0)
SELECT *
FROM issues
JOIN (
    SELECT product_id,
           list(units ORDER BY units)[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
           list(units ORDER BY units)[ceil(count(*) * 3 / 4)::BIGINT] AS upper_quartile
    FROM issues
    GROUP BY product_id
) USING (product_id)
WHERE units > upper_quartile + 10 * (upper_quartile - lower_quartile)
