WITH pairs (rule, record_id, order_id, event_day, reference_day) AS (
    SELECT 'order_before_signup', order_id, order_id, order_date::DATE, signup_date::DATE
    FROM bronze_orders JOIN current_customers USING (customer_id)
    UNION
    SELECT 'payment_before_order', payment_id, order_id, payment_date::DATE, order_date::DATE
    FROM bronze_payments JOIN bronze_orders USING (order_id)
    UNION
    SELECT 'settlement_before_payment', payment_id, order_id, settle_date::DATE, payment_date::DATE FROM bronze_payments
    UNION
    SELECT 'return_before_order', return_id, order_id, return_date::DATE, order_date::DATE
    FROM returns_matched JOIN bronze_orders USING (order_id)
)
SELECT *, (reference_day - event_day)::INTEGER AS days_early FROM pairs WHERE event_day < reference_day
