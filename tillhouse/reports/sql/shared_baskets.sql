-- For every two different products, in both orders, the number of baskets that hold both.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count
FROM basket_members a JOIN basket_members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
