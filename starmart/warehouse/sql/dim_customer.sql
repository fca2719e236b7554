-- One member per valid customer, numbered by id.
-- uses: valid_customer_records
SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id, full_name, birth_date, customer_type,
       city, state,
       (SELECT min(nullif(trim(place.region, ' '), '')) FROM regions place
           WHERE trim(place.zip_code, ' ') = winner.zip_code) AS region,
       zip_code
FROM (
    SELECT * FROM valid_customer_records
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY customer_type <> 'Retail', full_name, birth_date, city, state, zip_code
    ) = 1
) winner
