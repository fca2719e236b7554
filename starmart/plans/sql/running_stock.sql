-- Every movement with its position and the balance after it.
-- uses: stock_movements
SELECT product_id, row_number() OVER ledger AS movement_no, movement_date, variation,
       (sum(variation) OVER ledger)::DECIMAL(18, 2) AS balance
FROM stock_movements
WINDOW ledger AS (
    PARTITION BY product_id ORDER BY movement_date NULLS FIRST, variation NULLS FIRST ROWS UNBOUNDED PRECEDING
)
