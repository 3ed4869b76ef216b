SELECT 'order_items_validated' AS table_name, count(*) AS row_count,
       count(*) FILTER (NOT is_valid) AS flagged_rows, count(*) FILTER (is_valid IS NULL) AS unknown_rows
FROM order_items_validated
UNION ALL SELECT 'order_items_priced', count(*), 0, 0 FROM fct_order_items
UNION ALL SELECT 'orders_enriched', count(*), 0, 0 FROM orders_enriched
UNION ALL SELECT 'returns_matched', count(*), count(*) FILTER (is_orphaned), 0 FROM returns_matched
UNION ALL
SELECT 'payments_validated', count(*), count(*) FILTER (NOT is_valid_settlement_sequence),
       count(*) FILTER (is_valid_settlement_sequence IS NULL)
FROM payments_validated
