SELECT order_id, customer_id, store_id, o.order_date AS order_date_raw, status, channel,
       parse_time(o.order_date) AS order_date
FROM raw_orders o
