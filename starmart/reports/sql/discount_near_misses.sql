-- Invoices at most 10% short of a better rule, with the nearest such rule.
-- uses: discounted_invoices, discount_rules
SELECT billing_id, invoice_total, discount_pct,
       (threshold - invoice_total)::DECIMAL(18, 2) AS shortfall, percentage AS better_pct,
       (threshold::DECIMAL(28, 2) * (100 - percentage) * 0.01)::DECIMAL(18, 2) < invoice_net AS more_costs_less
FROM discounted_invoices
JOIN discount_rules ON sold_at BETWEEN opens AND closes
WHERE percentage > discount_pct AND threshold BETWEEN invoice_total AND invoice_total * 1.1
QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY threshold, percentage DESC) = 1
