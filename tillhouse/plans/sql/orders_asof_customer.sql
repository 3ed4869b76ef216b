WITH known AS (
    SELECT customer_id, first(loyalty_tier ORDER BY snapshot_date) AS first_tier,
           last(loyalty_tier ORDER BY snapshot_date) AS last_tier
    FROM scd2_customers
    GROUP BY customer_id
)
SELECT order_id, o.customer_id, order_date,
       CASE WHEN k.customer_id IS NULL THEN 'unknown_customer'
            WHEN order_date IS NULL THEN 'no_date'
            WHEN v.customer_id IS NULL THEN 'before_first_version'
            ELSE 'matched' END AS match_status,
       v.loyalty_tier AS loyalty_tier_at_purchase, v.valid_from AS version_valid_from,
       if(match_status = 'before_first_version', first_tier, v.loyalty_tier) AS tier_or_earliest,
       last_tier AS current_loyalty_tier
FROM bronze_orders o
LEFT JOIN known k ON k.customer_id = o.customer_id
LEFT JOIN scd2_customers v
       ON v.customer_id = o.customer_id AND valid_from <= order_date AND order_date < coalesce(valid_to, 'infinity')
