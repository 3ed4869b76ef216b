WITH broken (order_id, rule) AS (
    SELECT order_id, 'negative_net' FROM fct_orders WHERE order_net_amount < 0
    UNION SELECT order_id, 'several_payments' FROM raw_payments GROUP BY order_id HAVING count(DISTINCT payment_id) > 1
    UNION SELECT order_id, 'repeated_payment' FROM raw_payments GROUP BY order_id, payment_id HAVING count(*) > 1
    UNION SELECT order_id, 'repeated_line' FROM fct_order_items GROUP BY order_id, order_item_id HAVING count(*) > 1
)
SELECT order_id, rule, order_net_amount, valid_item_count,
       (SELECT count(*) FROM raw_payments p WHERE p.order_id = f.order_id) AS payment_rows
FROM fct_orders f JOIN broken USING (order_id)
