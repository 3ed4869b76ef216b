WITH keyed (table_name, column_name, id, snapshot_date) AS (
    SELECT 'customers', 'customer_id', customer_id, snapshot_date FROM raw_customers
    UNION ALL SELECT 'products', 'product_id', product_id, snapshot_date FROM raw_products
    UNION ALL SELECT 'stores', 'store_id', store_id, NULL FROM raw_stores
    UNION ALL SELECT 'orders', 'order_id', order_id, NULL FROM raw_orders
    UNION ALL SELECT 'order_items', 'order_item_id', order_item_id, NULL FROM raw_order_items
    UNION ALL SELECT 'payments', 'payment_id', payment_id, NULL FROM raw_payments
    UNION ALL SELECT 'payments', 'order_id', order_id, NULL FROM raw_payments
    UNION ALL SELECT 'returns', 'return_id', return_id, NULL FROM raw_returns
), tests (table_name, column_name) AS (VALUES
    ('customers', 'customer_id'), ('products', 'product_id'), ('stores', 'store_id'), ('orders', 'order_id'),
    ('order_items', 'order_item_id'), ('payments', 'payment_id'), ('payments', 'order_id'), ('returns', 'return_id')
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
       count(id) AS distinct_keys, count(id) FILTER (n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_rows_per_key,
       null_keys + repeated_keys = 0 AS passed
FROM tests LEFT JOIN (SELECT *, count(*) AS n FROM keyed GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name
