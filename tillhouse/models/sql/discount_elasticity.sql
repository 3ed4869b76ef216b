WITH points AS (
    SELECT category, discount, quantity, ln(1 - discount) AS x, ln(quantity) AS y
    FROM fct_order_items JOIN current_products USING (product_id)
    WHERE discount >= 0 AND discount < 1
)
SELECT category, count(*) AS line_count,
       CASE WHEN count(DISTINCT discount) = 1 THEN NULL
            WHEN count(DISTINCT quantity) = 1 THEN 0
            ELSE covar_pop(x, y) / var_pop(x) END AS elasticity,
       avg(y) - elasticity * avg(x) AS intercept,
       CASE WHEN count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1 THEN corr(x, y) ^ 2 END AS r_squared
FROM points
GROUP BY category
