-- The matched returns with their load date.
SELECT return_id, order_id, r.return_date AS return_date_raw, refund_amount, reason,
       parse_time(r.return_date) AS return_date,
       NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = r.order_id) AS is_orphaned, load_date
FROM raw_returns r
