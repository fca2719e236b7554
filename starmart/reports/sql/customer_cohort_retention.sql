-- The share of each quarter's new customers who bought in later quarters.
WITH visits AS (
    SELECT customer_id, sold_at,
           date_trunc('quarter', min(sold_at) OVER (PARTITION BY customer_id))::DATE AS cohort_start
    FROM (SELECT customer_id, sold_at FROM billing UNION ALL SELECT customer_id, sold_at FROM billing_history)
    WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL
)
SELECT cohort_start, date_diff('quarter', cohort_start, sold_at::DATE)::INT AS quarters_since,
       count(DISTINCT customer_id) AS active_count, cohort_size, active_count / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_start, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_start)
GROUP BY cohort_start, quarters_since, cohort_size
