-- The stock that would have covered 95% of all runs of 7 days in 2011.
-- uses: daily_stock_snapshot
SELECT product_id, avg(issued::DOUBLE) AS daily_issues, arg_max(closing_stock, calendar_date) AS on_hand,
       coalesce(quantile_disc(demand, 0.95) FILTER (run_days = 7), sum(issued) * 7 / count(*))::DECIMAL(18, 2)
           AS reorder_point,
       daily_issues > 0 AND on_hand <= reorder_point AS reorder_now
FROM (
    SELECT *, sum(issued) OVER week AS demand, count(*) OVER week AS run_days
    FROM daily_stock_snapshot
    WINDOW week AS (PARTITION BY product_id ORDER BY calendar_date ROWS 6 PRECEDING)
)
GROUP BY product_id
