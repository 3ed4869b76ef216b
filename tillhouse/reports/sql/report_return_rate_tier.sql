SELECT current_loyalty_tier, order_channel, count(*) AS order_count,
       count(*) FILTER (f.return_count > 0) AS returned_orders, sum(f.return_count)::BIGINT AS return_count,
       sum(order_net_amount) AS net_amount, sum(total_refund_amount) AS refund_amount,
       returned_orders / order_count AS return_rate,
       refund_amount::DOUBLE / nullif(net_amount, 0)::DOUBLE AS refund_rate
FROM fct_orders f
GROUP BY current_loyalty_tier, order_channel
