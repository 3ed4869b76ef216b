SELECT order_id, count(*) AS return_count, sum(refund_amount) AS total_refund_amount
FROM returns_matched
WHERE NOT is_orphaned
GROUP BY order_id
