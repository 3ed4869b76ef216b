SELECT * EXCLUDE (load_date) FROM bronze_payments ORDER BY payment_id LIMIT 10
