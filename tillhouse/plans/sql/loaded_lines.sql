-- The validated order lines with their load date.
SELECT i.*, quantity <= 0 AS is_negative_quantity, unit_price <= 0 AS is_negative_price,
       p.product_id IS NULL AS is_orphaned_product,
       quantity > 0 AND unit_price > 0 AND p.product_id IS NOT NULL AS is_valid
FROM raw_order_items i LEFT JOIN current_products p ON p.product_id = i.product_id
