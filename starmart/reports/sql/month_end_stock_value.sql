-- Every product's stock at each month end, at the price then in force.
-- uses: stock_calendar, price_changes
SELECT held.product_id, day AS month_end, closing_stock, price AS unit_price,
       (closing_stock::DECIMAL(20, 2) * price)::DECIMAL(18, 2) AS stock_value
FROM (SELECT * FROM stock_calendar WHERE day = last_day(day) AND day BETWEEN first_moved AND last_day(horizon)) held
ASOF LEFT JOIN price_changes change ON held.product_id = change.product_id
    AND (held.day + 1)::TIMESTAMP > change.valid_from
