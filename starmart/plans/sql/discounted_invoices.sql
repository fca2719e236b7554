-- Each invoice with the best discount it qualifies for.
-- uses: invoice_totals, discount_matches
SELECT invoice.*,
       coalesce(best.percentage, 0)::DECIMAL(5, 2) AS discount_pct,
       (invoice_total::DECIMAL(28, 2) * discount_pct * 0.01)::DECIMAL(18, 2) AS invoice_discount,
       (invoice_total::DECIMAL(28, 2) * (100 - discount_pct) * 0.01)::DECIMAL(18, 2) AS invoice_net
FROM invoice_totals invoice
LEFT JOIN (SELECT billing_id, max(percentage) AS percentage FROM discount_matches GROUP BY ALL) best USING (billing_id)
