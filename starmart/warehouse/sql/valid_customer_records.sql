-- The customer records that the dimension accepts.
-- uses: customer_records
SELECT * FROM customer_records
WHERE length(customer_id) <= 50 AND full_name IS NOT NULL
  AND greatest(length(full_name), length(city), length(state), length(zip_code)) <= 100
