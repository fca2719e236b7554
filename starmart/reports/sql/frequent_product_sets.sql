-- Sets of products in at least 10 baskets and 0.2% of all baskets.
-- uses: basket_items
WITH RECURSIVE
items AS (SELECT *, count(DISTINCT billing_id) OVER () AS all_baskets FROM basket_items),
found AS (
    SELECT billing_id, [product_id] AS products, all_baskets, count(*) OVER (PARTITION BY product_id) AS basket_count
    FROM items
    UNION ALL
    SELECT billing_id, list_append(products, product_id), found.all_baskets,
           count(*) OVER (PARTITION BY products, product_id)
    FROM found
    JOIN items USING (billing_id)
    WHERE product_id > products[-1] AND basket_count >= greatest(10, found.all_baskets * 0.002)
)
SELECT DISTINCT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       basket_count, basket_count / all_baskets AS support
FROM found
WHERE basket_count >= greatest(10, all_baskets * 0.002)
