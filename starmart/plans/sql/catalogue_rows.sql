-- The staged products in their real types, with the millilitres of each packaging.
SELECT TRY_CAST(regexp_extract(product_code, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
       nullif(trim(COLUMNS(*), ' '), '') AS "\0",
       coalesce(
           MAP {'1 LITER': 1000, '2 LITER': 2000, '670 CM3': 670, '330 CM3 CAN': 330, '500 CM3 CAN': 500}
               [upper(trim(products.packaging, ' '))],
           0
       ) AS capacity_ml
FROM products
