-- The rows and the main amount of each table that one run publishes.
SELECT 'bronze' AS layer, 'customers' AS table_name, count(*) AS row_count, NULL::DECIMAL(38, 4) AS amount_total
FROM raw_customers
UNION ALL SELECT 'bronze', 'products', count(*), coalesce(sum(unit_price), 0)::DECIMAL(38, 4) FROM raw_products
UNION ALL SELECT 'bronze', 'stores', count(*), NULL FROM raw_stores
UNION ALL SELECT 'bronze', 'orders', count(*), NULL FROM raw_orders
UNION ALL SELECT 'bronze', 'order_items', count(*), coalesce(sum(unit_price), 0)::DECIMAL(38, 4) FROM raw_order_items
UNION ALL SELECT 'bronze', 'payments', count(*), coalesce(sum(amount), 0)::DECIMAL(38, 4) FROM raw_payments
UNION ALL SELECT 'bronze', 'returns', count(*), coalesce(sum(refund_amount), 0)::DECIMAL(38, 4) FROM raw_returns
UNION ALL SELECT 'silver', 'customers_scd2', count(*), NULL FROM scd2_customers
UNION ALL SELECT 'silver', 'products_scd2', count(*), coalesce(sum(unit_price), 0)::DECIMAL(38, 4) FROM scd2_products
UNION ALL SELECT 'silver', 'order_items_validated', count(*), coalesce(sum(unit_price), 0)::DECIMAL(38, 4)
FROM raw_order_items
UNION ALL SELECT 'silver', 'order_items_priced', count(*), coalesce(sum(net_amount), 0) FROM fct_order_items
UNION ALL SELECT 'silver', 'orders_enriched', count(*), NULL FROM orders_enriched
UNION ALL SELECT 'silver', 'payments_validated', count(*), coalesce(sum(amount), 0)::DECIMAL(38, 4) FROM raw_payments
UNION ALL SELECT 'silver', 'returns_matched', count(*), coalesce(sum(refund_amount), 0)::DECIMAL(38, 4) FROM raw_returns
UNION ALL SELECT 'gold', 'fct_order_items', count(*), coalesce(sum(net_amount), 0) FROM fct_order_items
UNION ALL SELECT 'gold', 'fct_orders', count(*), coalesce(sum(order_net_amount), 0) FROM fct_orders
