WITH exported(table_name, row_count, amount) AS (
    SELECT 'order_items', count(*), sum(quantity * unit_price::DECIMAL(24, 2)) FROM raw_order_items
    UNION ALL SELECT 'payments', count(*), sum(amount) FROM raw_payments
    UNION ALL SELECT 'returns', count(*), sum(refund_amount) FROM raw_returns
), reached(table_name, row_count, amount) AS (
    SELECT 'order_items', sum(valid_item_count), sum(order_gross_amount) FROM fct_orders
    UNION ALL SELECT 'payments', count(payment_amount), sum(payment_amount) FROM fct_orders
    UNION ALL SELECT 'returns', sum(return_count), sum(total_refund_amount) FROM fct_orders
)
SELECT table_name, e.row_count AS source_rows, coalesce(e.amount, 0) AS source_amount,
       coalesce(r.row_count, 0)::BIGINT AS fact_rows, coalesce(r.amount, 0) AS fact_amount,
       source_rows - fact_rows AS left_out_rows, source_amount - fact_amount AS left_out_amount
FROM exported e JOIN reached r USING (table_name)
