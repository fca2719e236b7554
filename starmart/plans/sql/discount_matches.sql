-- Every pair of an invoice and a discount rule that applies to it.
-- uses: invoice_totals, discount_rules
SELECT billing_id, discount_id, percentage
FROM invoice_totals
JOIN discount_rules ON sold_at BETWEEN opens AND closes AND invoice_total >= threshold
