-- The different processed sales rows, each with the reason why the fact refuses it, or null.
-- uses: processed_sales, dim_product, dim_customer
SELECT * EXCLUDE (fault),
       coalesce(fault, if(count(*) OVER (PARTITION BY billing_id, product_id, fault) > 1, 'duplicate_key', NULL))
           AS reason
FROM (
    SELECT sale.*, product_sk, customer_sk,
           CASE WHEN year(sale_date) NOT BETWEEN 2000 AND 2099 THEN 'date'
                WHEN product_sk IS NULL THEN 'product'
                WHEN customer_sk IS NULL THEN 'customer'
                WHEN quantity IS NULL THEN 'quantity' END AS fault
    FROM (SELECT DISTINCT * FROM processed_sales) sale
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_customer USING (customer_id)
)
