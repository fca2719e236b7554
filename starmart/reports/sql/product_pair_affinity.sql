-- Pairs of products in at least two baskets, with confidence and lift.
-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items)
SELECT *, pair_count / count_a AS confidence_ab, pair_count / count_b AS confidence_ba,
       pair_count * (SELECT count(DISTINCT billing_id) FROM items) / (count_a * count_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
           a.baskets AS count_a, b.baskets AS count_b
    FROM items a
    JOIN items b ON a.billing_id = b.billing_id AND a.product_id < b.product_id
    GROUP BY ALL
)
WHERE pair_count >= 2
