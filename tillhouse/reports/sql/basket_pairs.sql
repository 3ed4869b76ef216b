WITH alone AS (SELECT product_id, count(*) AS n FROM basket_members GROUP BY product_id)
SELECT s.*, pair_count / (SELECT count(DISTINCT order_id) FROM basket_members) AS support,
       pair_count / a.n AS confidence_a_to_b, pair_count / b.n AS confidence_b_to_a,
       pair_count * (SELECT count(DISTINCT order_id) FROM basket_members) / (a.n * b.n) AS lift
FROM shared_baskets s JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b
WHERE product_a < product_b AND pair_count >= 5
