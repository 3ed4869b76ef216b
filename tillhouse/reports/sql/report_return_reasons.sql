SELECT o.region, order_channel,
       CASE WHEN reason IN ('faulty', 'wrong_size', 'not_wanted', 'broken_on_arrival') THEN reason
            WHEN reason IS NULL THEN 'unknown'
            ELSE 'other' END AS reason_group,
       count(*) AS return_count, coalesce(sum(refund_amount), 0) AS refund_amount,
       median(return_date::DATE - order_date::DATE) AS median_days
FROM returns_matched JOIN orders_enriched o USING (order_id)
GROUP BY ALL
