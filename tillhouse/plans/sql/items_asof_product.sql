SELECT order_item_id, order_id, i.product_id, quantity, i.unit_price, order_date,
       valid_from AS version_valid_from, category AS category_at_purchase, v.unit_price AS list_price_at_purchase,
       (quantity * (i.unit_price::DECIMAL(24, 2) - v.unit_price))::DECIMAL(38, 2) AS price_variance
FROM fct_order_items i
LEFT JOIN bronze_orders USING (order_id)
LEFT JOIN scd2_products v
       ON v.product_id = i.product_id AND valid_from <= order_date AND order_date < coalesce(valid_to, 'infinity')
