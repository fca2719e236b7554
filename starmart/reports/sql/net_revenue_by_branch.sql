-- Invoice amounts per month and channel.
-- uses: discounted_invoices
SELECT date_trunc('month', sold_at)::DATE AS month_start,
       CASE branch_id WHEN 1 THEN 'Retail' WHEN 2 THEN 'Wholesale' ELSE 'N/A' END AS branch_type,
       count(*) AS invoice_count, count(*) FILTER (discount_pct > 0) AS discounted_count,
       sum(invoice_total)::DECIMAL(18, 2) AS gross_revenue, sum(invoice_discount)::DECIMAL(18, 2) AS discount_amount,
       sum(invoice_net)::DECIMAL(18, 2) AS net_revenue, net_revenue::DOUBLE / invoice_count AS average_net
FROM discounted_invoices
WHERE sold_at IS NOT NULL AND invoice_total IS NOT NULL
GROUP BY 1, 2
