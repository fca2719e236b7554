-- Each readable holiday with its least name.
SELECT TRY_CAST(regexp_extract(holiday_date, '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1) AS TIMESTAMP)::DATE
           AS holiday,
       min(holiday_name) AS holiday_name
FROM holidays
WHERE holiday IS NOT NULL
GROUP BY ALL
