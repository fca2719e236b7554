-- Each return with the purchases it undoes. A customer's holding of a product never falls below zero, and the
-- units that come back are the last ones bought. The nth of those is matched with the nth unit returned.
-- uses: priced_sales_lines
WITH balances AS (
    SELECT *, row_number() OVER history AS turn, sum(quantity) OVER history AS balance
    FROM priced_sales_lines
    WHERE sold_at IS NOT NULL AND (quantity < 0 OR quantity > 0 AND customer_id IS NOT NULL)
    WINDOW history AS (
        PARTITION BY customer_id, product_id ORDER BY sold_at, quantity < 0, billing_id, employee_id NULLS FIRST
    )
),
holdings AS (
    SELECT *, balance - least(0, min(balance) OVER (PARTITION BY customer_id, product_id ORDER BY turn)) AS held
    FROM balances
),
traceable AS (
    SELECT *, if(quantity > 0,
                 least(quantity, held - min(held) OVER (PARTITION BY customer_id, product_id ORDER BY turn DESC)),
                 lag(held, 1, 0) OVER (PARTITION BY customer_id, product_id ORDER BY turn) - held) AS traced
    FROM holdings
),
numbered AS (
    SELECT *, sum(traced) OVER (PARTITION BY customer_id, product_id, quantity > 0 ORDER BY turn) AS last_unit
    FROM traceable
),
pairs AS (
    SELECT back.billing_id, back.customer_id, back.employee_id, back.product_id, back.sold_at AS returned_at,
           (least(back.last_unit, sale.last_unit)
               - greatest(back.last_unit - back.traced, sale.last_unit - sale.traced))::BIGINT AS units,
           back.unit_price AS credited_price,
           sale.sold_at AS purchased_at, sale.billing_id AS purchase_billing_id, sale.unit_price AS paid_price
    FROM numbered back
    JOIN numbered sale ON sale.customer_id = back.customer_id AND sale.product_id = back.product_id
    WHERE back.quantity < 0 AND sale.quantity > 0
    UNION ALL
    SELECT billing_id, customer_id, employee_id, product_id, sold_at, (-quantity - traced)::BIGINT, unit_price,
           NULL, NULL, NULL
    FROM numbered
    WHERE quantity < 0
)
SELECT *, (returned_at::DATE - purchased_at::DATE)::INT AS days_kept,
       (units * (credited_price - paid_price))::DECIMAL(18, 2) AS overcredited
FROM pairs
WHERE units > 0
