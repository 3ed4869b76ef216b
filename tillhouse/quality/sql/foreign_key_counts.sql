-- The rows under each value of each foreign key column, and whether its parent is known.
WITH children (table_name, column_name, id) AS (
    SELECT 'orders', 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'orders', 'store_id', store_id FROM raw_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM raw_order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'payments', 'order_id', order_id FROM raw_payments
    UNION ALL SELECT 'returns', 'order_id', order_id FROM raw_returns
), parents (column_name, id) AS (
    SELECT 'customer_id', customer_id FROM current_customers
    UNION ALL SELECT 'product_id', product_id FROM current_products
    UNION ALL SELECT 'store_id', store_id FROM raw_stores
    UNION ALL SELECT 'order_id', order_id FROM raw_orders
)
SELECT c.*, c.id IS NOT NULL AND p.id IS NULL AS is_orphan, count(*) AS n
FROM children c LEFT JOIN parents p ON p.column_name = c.column_name AND p.id = c.id
GROUP BY ALL
