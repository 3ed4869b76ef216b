SELECT *, (quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS gross_amount,
       (gross_amount * (1 - discount))::DECIMAL(38, 4) AS net_amount
FROM order_items_validated
WHERE is_valid
