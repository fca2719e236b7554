-- Units per day for four kinds of day, in every year with sales.
-- uses: merged_sales_lines, holiday_dates
SELECT year(day)::INT AS year, day_type, count(DISTINCT day)::INT AS day_count, count(sold_at) AS line_count,
       coalesce(sum(line.quantity), 0)::BIGINT AS quantity,
       coalesce(sum(line.quantity), 0) / day_count AS quantity_per_day
FROM (
    SELECT day,
           CASE WHEN day IN (SELECT holiday FROM holiday_dates) THEN 'holiday'
                WHEN day + 1 IN (SELECT holiday FROM holiday_dates) THEN 'eve'
                WHEN isodow(day) >= 6 THEN 'weekend' ELSE 'working' END AS day_type
    FROM (SELECT range::DATE AS day FROM range(DATE '2000-01-01', DATE '2100-01-01', INTERVAL 1 DAY))
    WHERE year(day) IN (SELECT year(sold_at) FROM merged_sales_lines)
)
LEFT JOIN merged_sales_lines line ON sold_at::DATE = day
GROUP BY 1, 2
