SELECT customer_id, snapshot_date, first_name, last_name, email, loyalty_tier, signup_date,
       scd_hash, valid_from, valid_to, is_current
FROM bronze_customers JOIN opened_versions USING (row_id)
WHERE dimension = 'customers'
