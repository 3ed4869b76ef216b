SELECT product_id, product_name, category FROM scd2_products WHERE is_current
