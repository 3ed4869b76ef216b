SELECT order_id, count(*) AS payments, coalesce(sum(amount), 0) AS paid,
       count(*) FILTER (amount >= 0) < count(*) AS has_bad_amount
FROM (SELECT DISTINCT * FROM raw_payments WHERE order_id IS NOT NULL)
GROUP BY order_id
