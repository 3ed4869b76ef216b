WITH judged(table_name, record_id, load_date, rules) AS (
    SELECT 'orders', order_id, load_date, [
        if(parse_time(order_date) IS NULL, 'undated', NULL),
        if(parse_time(order_date)::DATE > load_date, 'dated_after_load', NULL),
        if(customer_id IN (SELECT customer_id FROM current_customers), NULL, 'unknown_customer_id'),
        if(store_id IN (SELECT store_id FROM raw_stores), NULL, 'unknown_store_id')
    ] FROM raw_orders
    UNION ALL
    SELECT 'order_items', order_item_id, load_date, [
        if(quantity > 0, NULL, 'bad_quantity'),
        if(unit_price > 0, NULL, 'bad_price'),
        if(discount BETWEEN 0 AND 1, NULL, 'bad_discount'),
        if(order_id IN (SELECT order_id FROM raw_orders), NULL, 'unknown_order_id'),
        if(is_orphaned_product, 'unknown_product_id', NULL)
    ] FROM loaded_lines
    UNION ALL
    SELECT 'payments', payment_id, load_date, [
        if(payment_date IS NULL, 'undated', NULL),
        if(amount >= 0, NULL, 'bad_amount'),
        if(settle_date IS NULL AND settle_date_raw IS NOT NULL, 'unreadable_settlement', NULL),
        if(NOT is_valid_settlement_sequence, 'settled_before_payment', NULL),
        if(order_id IN (SELECT order_id FROM raw_orders), NULL, 'unknown_order_id')
    ] FROM loaded_payments
    UNION ALL
    SELECT 'returns', return_id, load_date, [
        if(return_date IS NULL, 'undated', NULL),
        if(refund_amount >= 0, NULL, 'bad_amount'),
        if(is_orphaned, 'unknown_order_id', NULL)
    ] FROM loaded_returns
)
SELECT DISTINCT table_name, record_id, load_date, rule
FROM (SELECT *, unnest(rules) AS rule FROM judged)
WHERE rule IS NOT NULL
