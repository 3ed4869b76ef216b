WITH months AS (
    SELECT f.region, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
           coalesce(sum(order_gross_amount), 0) AS gross_amount, sum(order_net_amount) AS net_amount,
           coalesce(sum(order_net_amount) FILTER (status = 'completed'), 0) AS completed_net_amount,
           sum(total_refund_amount) AS refund_amount
    FROM fct_orders f
    GROUP BY ALL
)
SELECT m.*, m.net_amount::DOUBLE / m.order_count AS avg_order_value,
       m.net_amount::DOUBLE / nullif(b.net_amount, 0)::DOUBLE AS growth_factor
FROM months m
LEFT JOIN months b ON b.region IS NOT DISTINCT FROM m.region AND b.order_month + INTERVAL 1 MONTH = m.order_month
