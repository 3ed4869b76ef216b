SELECT customer_id, first_name, last_name, email, loyalty_tier, signup_date, valid_from AS updated_at
FROM scd2_customers
WHERE is_current
