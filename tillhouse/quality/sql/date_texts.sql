-- Every value of every date text column, with its parsed time.
SELECT *, parse_time(text) AS parsed
FROM (
    SELECT 'customers' AS table_name, 'signup_date' AS column_name, signup_date AS text FROM raw_customers
    UNION ALL SELECT 'customers', 'updated_at', updated_at FROM raw_customers
    UNION ALL SELECT 'products', 'updated_at', updated_at FROM raw_products
    UNION ALL SELECT 'orders', 'order_date', order_date FROM raw_orders
    UNION ALL SELECT 'payments', 'payment_date', payment_date FROM raw_payments
    UNION ALL SELECT 'payments', 'settle_date', settle_date FROM raw_payments
    UNION ALL SELECT 'returns', 'return_date', return_date FROM raw_returns
)
