-- The calendar of 2000 to 2099 with its holidays.
-- uses: holiday_dates
SELECT (calendar_date - DATE '1999-12-31')::INT AS date_sk, calendar_date,
       day(calendar_date)::INT AS day, month(calendar_date)::INT AS month, monthname(calendar_date) AS month_name,
       quarter(calendar_date)::INT AS quarter, if(month(calendar_date) <= 6, 1, 2) AS semester,
       year(calendar_date)::INT AS year,
       dayofweek(calendar_date)::INT + 1 AS weekday, dayname(calendar_date) AS weekday_name,
       isodow(calendar_date) >= 6 AS is_weekend, holiday IS NOT NULL AS is_holiday, holiday_name
FROM (SELECT range::DATE AS calendar_date FROM range(DATE '2000-01-01', DATE '2100-01-01', INTERVAL 1 DAY))
LEFT JOIN holiday_dates ON holiday = calendar_date
