WITH RECURSIVE found AS (
    SELECT order_id, [product_id] AS products FROM basket_members
    UNION ALL
    SELECT order_id, list_append(products, product_id) AS extended
    FROM found JOIN basket_members USING (order_id)
    WHERE len(products) < 4 AND product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY extended) >= 20
)
SELECT products[1] AS product_1, products[2] AS product_2, products[3] AS product_3, products[4] AS product_4,
       len(products)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM basket_members) AS support
FROM found
WHERE len(products) > 1
GROUP BY products
