WITH bucketed AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, quantity * unit_price::DECIMAL(24, 2) AS face, discount,
           CASE WHEN is_orphaned_product THEN 'orphaned_product'
                WHEN quantity <= 0 THEN 'bad_quantity'
                WHEN unit_price <= 0 THEN 'bad_price'
                WHEN is_valid IS NULL THEN 'unknown_validity'
                WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN discount IS NULL THEN 'null_discount'
                ELSE 'counted' END AS bucket
    FROM order_items_validated i LEFT JOIN bronze_orders o ON o.order_id = i.order_id
)
SELECT order_month, bucket, count(*) AS line_count, coalesce(sum(abs(face)), 0) AS face_amount,
       coalesce(sum(face * (1 - discount)) FILTER (bucket = 'counted'), 0) AS net_amount
FROM bucketed
GROUP BY ALL
