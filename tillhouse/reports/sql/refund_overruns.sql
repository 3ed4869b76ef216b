SELECT return_id, order_id, (row_number() OVER so_far)::INTEGER AS return_number,
       coalesce(sum(refund_amount) OVER so_far, 0) AS refunded_so_far, coalesce(paid, 0) AS paid_amount,
       refunded_so_far - paid_amount AS excess_amount
FROM (SELECT DISTINCT * FROM returns_matched WHERE NOT is_orphaned) LEFT JOIN paid_per_order USING (order_id)
WINDOW so_far AS (PARTITION BY order_id ORDER BY return_date NULLS LAST, return_id)
QUALIFY excess_amount > 0
