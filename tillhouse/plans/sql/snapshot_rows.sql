-- The rows of both dimensions in one shape. In each snapshot, a key's usable row of place 1 wins.
SELECT *, key_value IS NOT NULL AND updated_at IS NOT NULL AS usable,
       row_number() OVER (
           PARTITION BY dimension, key_value, snapshot_date ORDER BY updated_at DESC NULLS LAST, row_id DESC
       ) AS place
FROM (
    SELECT 'customers' AS dimension, row_id, snapshot_date, customer_id AS key_value, updated_at_raw, updated_at,
           [first_name, last_name, email, loyalty_tier] AS tracked
    FROM bronze_customers
    UNION ALL
    SELECT 'products', row_id, snapshot_date, product_id, updated_at_raw, updated_at,
           [product_name, category, unit_price::VARCHAR]
    FROM bronze_products
)
