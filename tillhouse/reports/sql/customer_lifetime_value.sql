WITH placed AS (
    SELECT *, order_date::DATE - lag(order_date::DATE) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap,
           count(*) OVER (PARTITION BY customer_id, store_id) AS visits
    FROM fct_orders
)
SELECT customer_id, loyalty_tier, count(order_id) AS order_count,
       coalesce(sum(order_net_amount), 0) AS net_amount, coalesce(sum(total_refund_amount), 0) AS refund_amount,
       net_amount - refund_amount::DECIMAL(38, 4) AS lifetime_value,
       min(order_date)::DATE AS first_order_day, max(order_date)::DATE AS last_order_day,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days,
       first(store_id ORDER BY visits DESC, store_id) FILTER (store_id IS NOT NULL) AS favourite_store_id
FROM current_customers LEFT JOIN placed USING (customer_id)
GROUP BY customer_id, loyalty_tier
