WITH shares AS (
    SELECT product_id, order_id, net_amount, return_count,
           total_refund_amount::DOUBLE * net_amount::DOUBLE / (sum(net_amount) OVER (PARTITION BY order_id))::DOUBLE
               AS share
    FROM fct_order_items JOIN fct_orders USING (order_id)
    WHERE net_amount > 0
)
SELECT product_id, sum(s.net_amount) AS net_amount, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (return_count > 0) AS returned_orders,
       sum(share) AS allocated_refund, sum(share) / sum(s.net_amount)::DOUBLE AS refund_rate
FROM shares s
GROUP BY product_id
