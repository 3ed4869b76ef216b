WITH written (table_name, row_count, null_flags) AS (
    SELECT 'customers', count(*), 2 * count(*) - count(email) - count(loyalty_tier) FROM raw_customers
    UNION ALL SELECT 'products', count(*), 0 FROM raw_products
    UNION ALL SELECT 'stores', count(*), 0 FROM raw_stores
    UNION ALL SELECT 'orders', count(*), 0 FROM raw_orders
    UNION ALL SELECT 'order_items', count(*), 0 FROM raw_order_items
    UNION ALL SELECT 'payments', count(*), 0 FROM raw_payments
    UNION ALL SELECT 'returns', count(*), 0 FROM raw_returns
)
SELECT table_name, row_count,
       (SELECT count(text) FROM date_texts d WHERE d.table_name = w.table_name AND parsed IS NULL) AS unparsed_dates,
       null_flags
FROM written w
