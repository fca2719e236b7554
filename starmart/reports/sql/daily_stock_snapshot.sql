-- Every product's stock on every day of 2011.
-- uses: stock_calendar
SELECT product_id, day AS calendar_date, received, issued, closing_stock
FROM stock_calendar
WHERE year(day) = 2011
