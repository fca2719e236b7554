-- One member per valid product, numbered by id.
-- uses: catalogue_rows
SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id, description,
       coalesce(
           [kind FOR kind IN ['Energy Drink', 'Beer', 'Cola', 'Soda', 'Juice']
               IF contains(lower(description), lower(kind))][1],
           'Other'
       ) AS category,
       packaging, description ILIKE '%diet%' AS is_diet, capacity_ml,
       CASE WHEN capacity_ml = 0 THEN 'N/A' WHEN capacity_ml IN (330, 500) THEN 'Can'
            ELSE 'Bottle' END AS container_type
FROM (
    SELECT * FROM catalogue_rows
    WHERE product_id IS NOT NULL AND length(product_code) <= 100 AND length(description) <= 100
        AND length(packaging) <= 100
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY description, packaging) = 1
)
