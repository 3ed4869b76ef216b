-- The line fact with its load date.
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount, load_date,
       (quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS gross_amount,
       (gross_amount * (1 - discount))::DECIMAL(38, 4) AS net_amount
FROM loaded_lines
WHERE is_valid
