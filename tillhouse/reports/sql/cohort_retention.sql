WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_customers
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since_signup, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention_rate,
       sum(order_net_amount) AS net_amount,
       sum(net_amount) OVER (PARTITION BY cohort_month ORDER BY months_since_signup) AS cumulative_net_amount
FROM members JOIN fct_orders USING (customer_id)
WHERE months_since_signup >= 0
GROUP BY cohort_month, months_since_signup, cohort_size
