WITH loads AS (
    SELECT order_id, load_date FROM raw_orders
    UNION ALL SELECT order_id, load_date FROM raw_order_items
    UNION ALL SELECT order_id, load_date FROM raw_payments
    UNION ALL SELECT order_id, load_date FROM raw_returns
)
SELECT *
FROM fct_orders JOIN (SELECT order_id, max(load_date) AS last_load_date FROM loads GROUP BY 1) USING (order_id)
