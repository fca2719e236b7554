-- Ids that no master row answers.
-- uses: stock_movements, catalogue_rows, customer_records
SELECT source AS reference, id::VARCHAR AS missing_value, count(*) AS row_count
FROM (
    SELECT 'billing_detail.billing_id', 'invoice', billing_id FROM billing_detail
    UNION ALL SELECT 'billing_detail.product_id', 'product', product_id FROM billing_detail
    UNION ALL SELECT 'billing_history.product_id', 'product', product_id FROM billing_history
    UNION ALL SELECT 'stock.product_code', 'product', product_id FROM stock_movements
    UNION ALL SELECT 'billing.customer_id', 'customer', customer_id FROM billing
    UNION ALL SELECT 'billing_history.customer_id', 'customer', customer_id FROM billing_history
    UNION ALL SELECT 'billing.employee_id', 'employee', employee_id FROM billing
    UNION ALL SELECT 'billing_history.employee_id', 'employee', employee_id FROM billing_history
    UNION ALL SELECT 'billing.branch_id', 'branch', branch_id FROM billing
) used (source, kind, id)
ANTI JOIN (
    SELECT 'invoice', billing_id::VARCHAR FROM billing
    UNION ALL SELECT 'product', product_id::VARCHAR FROM catalogue_rows
    UNION ALL SELECT 'customer', customer_id FROM customer_records
    UNION ALL SELECT 'employee', trim(employee_id, ' ') FROM employees
    UNION ALL SELECT 'branch', unnest(['-1', '1', '2'])
) listed (kind, code) ON listed.kind = used.kind AND listed.code = used.id::VARCHAR
WHERE id IS NOT NULL
GROUP BY ALL
