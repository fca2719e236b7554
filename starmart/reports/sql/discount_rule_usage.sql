-- The invoices that each discount id applied to and won.
-- uses: discount_matches, discounted_invoices
WITH offers AS (
    SELECT *, percentage IS NOT NULL
               AND row_number() OVER (PARTITION BY billing_id ORDER BY percentage DESC, rule) = 1 AS won
    FROM (SELECT billing_id, percentage, nullif(trim(discount_id, ' '), '') AS rule FROM discount_matches)
    JOIN discounted_invoices USING (billing_id)
)
SELECT discount_id, count(DISTINCT billing_id) AS eligible_count, count(*) FILTER (won) AS won_count,
       coalesce(sum(invoice_total) FILTER (won), 0)::DECIMAL(18, 2) AS gross_revenue,
       coalesce(sum(invoice_discount) FILTER (won), 0)::DECIMAL(18, 2) AS discount_amount
FROM (SELECT DISTINCT nullif(trim(discount_id, ' '), '') AS discount_id FROM discounts)
LEFT JOIN offers ON rule IS NOT DISTINCT FROM discount_id
GROUP BY discount_id
