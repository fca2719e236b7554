-- Every customer id with its position in text order.
-- uses: customer_records
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_sk
FROM customer_records
GROUP BY customer_id
