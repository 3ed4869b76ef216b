SELECT 'invalid_line' AS check_name, load_date, NOT is_valid AS is_bad FROM loaded_lines
UNION ALL SELECT 'bad_settlement', load_date, NOT is_valid_settlement_sequence FROM loaded_payments
UNION ALL SELECT 'orphaned_return', load_date, is_orphaned FROM loaded_returns
UNION ALL SELECT 'undated_order', load_date, parse_time(order_date) IS NULL FROM raw_orders
