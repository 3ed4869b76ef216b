SELECT order_id, o.customer_id,
       CASE WHEN c.customer_id IS NOT NULL THEN concat_ws(' ', first_name, last_name) END AS customer_name,
       loyalty_tier AS current_loyalty_tier, o.store_id, store_name, s.region, order_date, status,
       o.channel AS order_channel, s.channel AS store_channel
FROM bronze_orders o
LEFT JOIN current_customers c ON c.customer_id = o.customer_id
LEFT JOIN raw_stores s ON s.store_id = o.store_id
