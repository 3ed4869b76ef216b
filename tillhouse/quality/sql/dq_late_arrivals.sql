WITH arrivals (table_name, order_id, load_date, event_time) AS (
    SELECT 'orders', order_id, load_date, parse_time(order_date) FROM raw_orders
    UNION ALL SELECT 'payments', order_id, load_date, payment_date FROM loaded_payments
    UNION ALL SELECT 'returns', order_id, load_date, return_date FROM loaded_returns
    UNION ALL
    SELECT 'order_items', order_id, load_date, order_date FROM raw_order_items LEFT JOIN bronze_orders USING (order_id)
), lags AS (
    SELECT table_name, date_trunc('month', a.load_date)::DATE AS load_month,
           (a.load_date - event_time::DATE)::INTEGER AS days, a.load_date < o.load_date AS is_early
    FROM arrivals a LEFT JOIN raw_orders o USING (order_id)
)
SELECT table_name, load_month, count(*) AS row_count, count(*) - count(days) AS undated_rows,
       count(*) FILTER (days > 1) AS late_rows,
       list(days ORDER BY days NULLS LAST)[(count(days) * 99 + 99) // 100] AS p99_lag_days,
       count(*) FILTER (is_early) AS before_order_rows
FROM lags
GROUP BY table_name, load_month
