SELECT * FROM (VALUES
    ('customers.csv', 'customer_id,first_name,last_name,email,signup_date,loyalty_tier,updated_at'),
    ('products.csv', 'product_id,product_name,category,unit_price,updated_at'),
    ('stores.csv', 'store_id,store_name,region,channel'),
    ('orders.csv', 'order_id,customer_id,store_id,order_date,status,channel'),
    ('order_items.csv', 'order_item_id,order_id,product_id,quantity,unit_price,discount'),
    ('payments.csv', 'payment_id,order_id,payment_date,settle_date,amount,payment_method'),
    ('returns.csv', 'return_id,order_id,return_date,refund_amount,reason')
) AS files (file_name, expected_header)
