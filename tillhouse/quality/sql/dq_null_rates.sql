WITH cells AS (
    SELECT 'customers' AS table_name, * FROM (UNPIVOT (SELECT [list(COLUMNS(*)::VARCHAR)] FROM raw_customers) ON *)
    UNION ALL SELECT 'products', * FROM (UNPIVOT (SELECT [list(COLUMNS(*)::VARCHAR)] FROM raw_products) ON *)
    UNION ALL SELECT 'stores', * FROM (UNPIVOT (SELECT [list(COLUMNS(*)::VARCHAR)] FROM raw_stores) ON *)
    UNION ALL SELECT 'orders', * FROM (UNPIVOT (SELECT [list(COLUMNS(*)::VARCHAR)] FROM raw_orders) ON *)
    UNION ALL SELECT 'order_items', * FROM (UNPIVOT (SELECT [list(COLUMNS(*)::VARCHAR)] FROM raw_order_items) ON *)
    UNION ALL SELECT 'payments', * FROM (UNPIVOT (SELECT [list(COLUMNS(*)::VARCHAR)] FROM raw_payments) ON *)
    UNION ALL SELECT 'returns', * FROM (UNPIVOT (SELECT [list(COLUMNS(*)::VARCHAR)] FROM raw_returns) ON *)
)
SELECT table_name, name AS column_name, coalesce(len(value[1]), 0) AS row_count,
       coalesce(len([cell FOR cell IN value[1] IF cell IS NULL]), 0) AS null_count,
       coalesce(len([cell FOR cell IN value[1] IF replace(cell, ' ', '') = '']), 0) AS blank_count,
       null_count / nullif(row_count, 0) AS null_rate,
       row_count > 0 AND (null_count = 0 OR name IN ('email', 'loyalty_tier')) AS passed
FROM cells
WHERE name NOT IN ('row_id', 'snapshot_date', 'load_date')
