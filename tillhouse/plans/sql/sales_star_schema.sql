-- A sale takes the last version begun by its time, or the very last if it has no time, and otherwise the first.
SELECT order_item_id, order_id, order_date::DATE AS order_day, store_id,
       (SELECT o.customer_id || '@' || coalesce(
                   max(snapshot_date) FILTER (coalesce(valid_from <= o.order_date, true)), min(snapshot_date))
        FROM scd2_customers v WHERE v.customer_id = o.customer_id) AS customer_version_key,
       (SELECT l.product_id || '@' || coalesce(
                   max(snapshot_date) FILTER (coalesce(valid_from <= o.order_date, true)), min(snapshot_date))
        FROM scd2_products v WHERE v.product_id = l.product_id) AS product_version_key,
       status, channel AS order_channel, quantity, gross_amount, net_amount
FROM fct_order_items l JOIN bronze_orders o USING (order_id)
