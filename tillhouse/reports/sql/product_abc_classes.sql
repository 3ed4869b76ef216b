WITH sold AS (
    SELECT product_id, category, coalesce(sum(net_amount), 0) AS net_amount
    FROM current_products LEFT JOIN fct_order_items USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(net_amount) OVER best_first AS so_far,
           sum(greatest(net_amount, 0)) OVER () AS revenue
    FROM sold
    WINDOW best_first AS (ORDER BY net_amount DESC, product_id)
)
SELECT product_id, category, net_amount, sales_rank,
       CASE WHEN net_amount > 0 THEN so_far::DOUBLE / revenue::DOUBLE END AS cumulative_share,
       CASE WHEN net_amount <= 0 THEN 'D'
            WHEN so_far - net_amount < 0.80 * revenue THEN 'A'
            WHEN so_far - net_amount < 0.95 * revenue THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
