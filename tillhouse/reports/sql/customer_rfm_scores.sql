WITH buyers AS (
    SELECT customer_id, (DATE '2026-09-01' - max(order_date)::DATE)::INTEGER AS recency_days,
           count(*) AS frequency, sum(order_net_amount) AS monetary
    FROM fct_orders SEMI JOIN current_customers USING (customer_id)
    WHERE status = 'completed' AND order_date < TIMESTAMP '2026-09-01'
    GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
