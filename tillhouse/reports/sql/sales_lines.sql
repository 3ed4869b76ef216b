-- The fact lines of known orders, with their order's and their product's current details.
SELECT *, order_date::DATE AS order_day, date_trunc('month', order_date)::DATE AS order_month
FROM fct_order_items JOIN orders_enriched USING (order_id) JOIN current_products USING (product_id)
