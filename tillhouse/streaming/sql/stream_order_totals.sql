SELECT order_id, coalesce(i.valid_item_count, 0) AS valid_item_count, order_gross_amount,
       coalesce(i.order_net_amount, 0) AS order_net_amount,
       coalesce(returned, 0) AS return_count, coalesce(refunded, 0) AS total_refund_amount
FROM items_by_order i
FULL JOIN (SELECT order_id, count(*) AS returned, sum(refund_amount) AS refunded FROM raw_returns GROUP BY 1)
    USING (order_id)
WHERE order_id IS NOT NULL
