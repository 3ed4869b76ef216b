SELECT order_id, order_net_amount, coalesce(payments, 0) AS payment_count, coalesce(paid, 0) AS paid_amount,
       paid_amount::DECIMAL(38, 4) - order_net_amount AS difference,
       CASE WHEN order_net_amount IS NULL THEN 'unknown_order'
            WHEN payments IS NULL THEN 'unpaid'
            WHEN has_bad_amount THEN 'bad_amount'
            WHEN abs(difference) <= 0.01 THEN 'matched'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS outcome
FROM fct_orders FULL JOIN paid_per_order USING (order_id)
