SELECT payment_id, order_id, p.payment_date AS payment_date_raw, p.settle_date AS settle_date_raw,
       amount, payment_method,
       parse_time(p.payment_date) AS payment_date, parse_time(p.settle_date) AS settle_date, load_date
FROM raw_payments p
