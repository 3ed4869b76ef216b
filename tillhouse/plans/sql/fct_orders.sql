SELECT o.*, coalesce(i.valid_item_count, 0) AS valid_item_count, order_gross_amount,
       coalesce(i.order_net_amount, 0) AS order_net_amount,
       amount AS payment_amount, is_valid_settlement_sequence, settlement_lag_days,
       coalesce(r.return_count, 0) AS return_count, coalesce(r.total_refund_amount, 0) AS total_refund_amount
FROM orders_enriched o
LEFT JOIN items_by_order i USING (order_id)
LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM payments_validated ORDER BY payment_id) USING (order_id)
LEFT JOIN returns_by_order r USING (order_id)
