SELECT 'bronze' AS layer, table_name, row_count, NULL::BIGINT AS open_versions FROM bronze_ingest_run
UNION ALL SELECT 'silver', 'customers_scd2', count(*), count(*) FILTER (is_current) FROM scd2_customers
UNION ALL SELECT 'silver', 'products_scd2', count(*), count(*) FILTER (is_current) FROM scd2_products
UNION ALL SELECT 'silver', table_name, row_count, NULL FROM silver_transform_run
UNION ALL SELECT 'gold', 'fct_order_items', count(*), NULL FROM fct_order_items
UNION ALL SELECT 'gold', 'fct_orders', count(*), NULL FROM fct_orders
