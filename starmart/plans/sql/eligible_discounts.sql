-- All rules that each invoice qualifies for.
-- uses: invoice_totals, discount_matches
SELECT invoice.billing_id, sold_at, invoice_total, discount_id, percentage,
       offer.billing_id IS NOT NULL AS matched,
       coalesce(percentage = max(percentage) OVER (PARTITION BY invoice.billing_id), false) AS is_best
FROM invoice_totals invoice
LEFT JOIN discount_matches offer ON offer.billing_id = invoice.billing_id
