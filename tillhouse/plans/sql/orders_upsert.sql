WITH states AS (
    SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM raw_order_changes WHERE order_id IS NOT NULL
)
SELECT order_id, customer_id, store_id, parse_time(s.order_date) AS order_date, status, channel, change_id,
       CASE WHEN change_id IS NULL THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'updated'
            ELSE 'inserted' END AS action
FROM states s
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1
