SELECT o.order_id, payment_id, order_day, amount, (payment_date::DATE - order_day)::INTEGER AS days_to_pay
FROM (SELECT order_id, load_date, parse_time(order_date)::DATE AS order_day FROM raw_orders) o
LEFT JOIN (SELECT DISTINCT * FROM bronze_payments) p
       ON p.order_id = o.order_id
      AND payment_date::DATE - order_day BETWEEN 0 AND 3
      AND p.load_date - o.load_date BETWEEN -14 AND 14
