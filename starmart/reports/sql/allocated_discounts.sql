-- Each line's part of its invoice's discount, by largest remainder.
-- uses: priced_sales_lines, discounted_invoices
SELECT billing_id, customer_id, employee_id, product_id, gross_amount,
       ((cents + (turn <= missing_cents)::INT) * 0.01)::DECIMAL(18, 2) AS line_discount,
       (gross_amount - line_discount)::DECIMAL(18, 2) AS line_net
FROM (
    SELECT *, invoice_discount * 100 - sum(cents) OVER (PARTITION BY billing_id) AS missing_cents,
           row_number() OVER (
               PARTITION BY billing_id ORDER BY exact_cents - cents DESC, product_id, customer_id, employee_id
           ) AS turn
    FROM (
        SELECT line.*, invoice_discount,
               gross_amount::DECIMAL(28, 2) * discount_pct AS exact_cents, floor(exact_cents)::BIGINT AS cents
        FROM priced_sales_lines line
        JOIN discounted_invoices USING (billing_id)
        WHERE line.sold_at IS NOT NULL AND gross_amount IS NOT NULL
    )
)
