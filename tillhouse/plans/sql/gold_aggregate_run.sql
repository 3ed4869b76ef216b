SELECT (SELECT count(*) FROM fct_order_items) AS line_rows,
       (SELECT count(*) FROM fct_orders) AS order_rows,
       (SELECT count(*) FROM orders_enriched) AS source_order_rows,
       (SELECT count(*) FROM fct_orders) = (SELECT count(*) FROM orders_enriched) AS row_counts_match,
       negative_net_orders, multi_payment_orders,
       (SELECT coalesce(sum(net_amount), 0) FROM fct_order_items) AS line_net_amount,
       (SELECT coalesce(sum(f.order_net_amount), 0) FROM fct_orders f) AS order_net_amount,
       (SELECT coalesce(sum(net_amount), 0) FROM fct_order_items ANTI JOIN raw_orders USING (order_id))
           AS unattached_net_amount,
       (SELECT count(*) FROM fct_orders) = (SELECT count(*) FROM orders_enriched)
           AND negative_net_orders + multi_payment_orders = 0 AS passed
FROM (
    SELECT count(*) FILTER (order_net_amount < 0) AS negative_net_orders,
           count(*) FILTER (order_id IN (SELECT order_id FROM raw_payments GROUP BY 1 HAVING count(*) > 1))
               AS multi_payment_orders
    FROM fct_orders
)
