-- The validated payments with their load date.
SELECT * EXCLUDE (load_date), settle_date >= payment_date AS is_valid_settlement_sequence,
       (settle_date::DATE - payment_date::DATE)::INTEGER AS settlement_lag_days, load_date
FROM bronze_payments
