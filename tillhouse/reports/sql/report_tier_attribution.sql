SELECT match_status, loyalty_tier_at_purchase, a.current_loyalty_tier, count(*) AS order_count,
       count(DISTINCT a.customer_id) AS customer_count,
       sum(order_net_amount) AS net_amount, sum(total_refund_amount) AS refund_amount,
       match_status = 'matched' AND loyalty_tier_at_purchase IS DISTINCT FROM a.current_loyalty_tier AS is_misattributed
FROM orders_asof_customer a JOIN fct_orders USING (order_id)
GROUP BY ALL
