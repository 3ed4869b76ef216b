SELECT parse_time(order_date)::DATE AS order_day, store_id, count(*) AS order_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders, count(*) FILTER (channel = 'online') AS online_orders
FROM raw_orders
WHERE load_date - order_day BETWEEN 0 AND 7
GROUP BY ALL
