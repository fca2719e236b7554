-- Recency, frequency and spending at the end of 2011, each scored by its rank.
-- uses: discounted_invoices
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, (DATE '2011-12-31' - max(sold_at)::DATE)::INT AS recency_days, count(*) AS frequency,
           coalesce(sum(invoice_net), 0)::DECIMAL(18, 2) AS monetary
    FROM discounted_invoices
    WHERE customer_id IS NOT NULL AND sold_at::DATE <= DATE '2011-12-31'
    GROUP BY customer_id
)
