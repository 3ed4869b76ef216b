-- A history only grows, so that of the first run is the versions opened by then.
WITH then_customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, concat_ws(' ', first_name, last_name) AS name, loyalty_tier
    FROM scd2_customers
    WHERE snapshot_date <= DATE '2026-06-01'
    ORDER BY snapshot_date DESC
), then_lines AS (
    SELECT order_id, count(*) AS lines, sum(gross_amount) AS gross, sum(net_amount) AS net
    FROM priced_lines
    WHERE load_date <= DATE '2026-06-01'
      AND product_id IN (SELECT product_id FROM scd2_products WHERE snapshot_date <= DATE '2026-06-01')
    GROUP BY order_id
), then_payments AS (
    SELECT DISTINCT ON (order_id) * FROM loaded_payments WHERE load_date <= DATE '2026-06-01' ORDER BY payment_id
), then_returns AS (
    SELECT order_id, count(*) AS returned, sum(refund_amount) AS refunded
    FROM raw_returns
    WHERE load_date <= DATE '2026-06-01'
    GROUP BY order_id
), then_orders AS (
    SELECT order_id, name, loyalty_tier, coalesce(l.lines, 0) AS lines, gross, coalesce(l.net, 0) AS net,
           amount, is_valid_settlement_sequence AS in_sequence, settlement_lag_days AS lag_days,
           coalesce(r.returned, 0) AS returned, coalesce(r.refunded, 0) AS refunded
    FROM raw_orders o
    LEFT JOIN then_customers USING (customer_id)
    LEFT JOIN then_lines l USING (order_id)
    LEFT JOIN then_payments USING (order_id)
    LEFT JOIN then_returns r USING (order_id)
    WHERE o.load_date <= DATE '2026-06-01'
)
SELECT order_id, if(lines IS NULL, 'new', 'restated') AS change,
       loyalty_tier AS old_loyalty_tier, current_loyalty_tier AS new_loyalty_tier,
       net AS old_net_amount, order_net_amount AS new_net_amount,
       amount AS old_payment_amount, payment_amount AS new_payment_amount,
       refunded AS old_refund_amount, total_refund_amount AS new_refund_amount
FROM fct_orders LEFT JOIN then_orders USING (order_id)
WHERE (name, loyalty_tier, lines, gross, net, amount, in_sequence, lag_days, returned, refunded) IS DISTINCT FROM (
    customer_name, current_loyalty_tier, valid_item_count, order_gross_amount, order_net_amount,
    payment_amount, is_valid_settlement_sequence, settlement_lag_days, return_count, total_refund_amount
)
