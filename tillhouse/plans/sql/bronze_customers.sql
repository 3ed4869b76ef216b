SELECT row_id, snapshot_date, customer_id, first_name, last_name, email,
       c.signup_date AS signup_date_raw, loyalty_tier, c.updated_at AS updated_at_raw,
       parse_time(c.signup_date) AS signup_date, parse_time(c.updated_at) AS updated_at,
       email IS NULL AS email_is_null, loyalty_tier IS NULL AS loyalty_tier_is_null
FROM customer_exports c
