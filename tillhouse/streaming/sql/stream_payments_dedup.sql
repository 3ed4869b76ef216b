SELECT DISTINCT * EXCLUDE (payment_date_raw, settle_date_raw) FROM loaded_payments
