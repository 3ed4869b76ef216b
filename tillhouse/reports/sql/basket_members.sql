SELECT DISTINCT order_id, product_id FROM fct_order_items WHERE order_id IS NOT NULL
