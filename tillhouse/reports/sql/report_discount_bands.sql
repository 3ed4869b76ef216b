SELECT category,
       CASE WHEN discount IS NULL THEN 'unknown'
            WHEN discount < 0 OR discount > 0.30 THEN 'out_of_range'
            WHEN discount > 0.20 THEN 'high'
            WHEN discount > 0.10 THEN 'medium'
            WHEN discount > 0 THEN 'low'
            ELSE 'none' END AS discount_band,
       count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(i.gross_amount) AS gross_amount,
       coalesce(sum(i.gross_amount * discount), 0)::DECIMAL(38, 4) AS discount_amount,
       sum(i.gross_amount)::DOUBLE / (sum(sum(i.gross_amount)) OVER (PARTITION BY category))::DOUBLE AS gross_share
FROM fct_order_items i JOIN current_products USING (product_id)
GROUP BY category, discount_band
