WITH per_order AS (
    SELECT f.order_date::DATE AS order_day, f.store_id, order_net_amount,
           CASE WHEN o.load_date < DATE '2026-08-01' THEN (
               SELECT coalesce(sum(net_amount), 0)
               FROM priced_lines l
               WHERE l.order_id = f.order_id AND l.load_date < DATE '2026-08-01'
           ) END AS first_amount,
           o.load_date >= DATE '2026-08-01' OR EXISTS (
               SELECT 1 FROM raw_order_items l WHERE l.order_id = f.order_id AND l.load_date >= DATE '2026-08-01'
           ) AS is_late
    FROM fct_orders f JOIN raw_orders o USING (order_id)
    WHERE f.order_date IS NOT NULL
)
SELECT order_day, store_id, count(*) AS order_count, sum(order_net_amount) AS net_amount,
       sum(first_amount) AS previous_net_amount,
       bool_or(bool_or(is_late)) OVER (PARTITION BY order_day) AS day_refreshed
FROM per_order
GROUP BY order_day, store_id
