WITH monthly AS (
    SELECT order_month, category, product_id, product_name, sum(quantity)::BIGINT AS units,
           coalesce(sum(net_amount), 0) AS net_amount
    FROM sales_lines
    WHERE order_month IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, category,
       (row_number() OVER (PARTITION BY order_month, category ORDER BY net_amount DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, product_name, units, net_amount,
       net_amount::DOUBLE / nullif(sum(net_amount) OVER (PARTITION BY order_month, category), 0)::DOUBLE
           AS category_share
FROM monthly
QUALIFY sales_rank <= 10
