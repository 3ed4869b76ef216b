WITH coded (table_name, column_name, value, accepted) AS (
    SELECT 'customers', 'loyalty_tier', loyalty_tier, ['bronze', 'silver', 'gold', 'platinum'] FROM raw_customers
    UNION ALL SELECT 'orders', 'status', status, ['completed', 'cancelled', 'pending'] FROM raw_orders
    UNION ALL SELECT 'orders', 'channel', channel, ['in_store', 'online'] FROM raw_orders
    UNION ALL SELECT 'stores', 'channel', channel, ['in_store', 'online'] FROM raw_stores
    UNION ALL
    SELECT 'payments', 'payment_method', payment_method, ['card', 'wallet', 'gift_card', 'bank_transfer']
    FROM raw_payments
), tidied AS (
    SELECT *, translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidy FROM coded
)
SELECT table_name, column_name, value, count(*) AS row_count,
       if(list_contains(accepted, tidy), tidy, NULL) AS suggested_value
FROM tidied
WHERE NOT list_contains(accepted, value)
GROUP BY ALL
