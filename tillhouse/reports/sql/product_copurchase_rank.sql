WITH RECURSIVE nodes AS (
    SELECT product_id, count(product_b) AS neighbour_count, coalesce(sum(pair_count), 0)::BIGINT AS strength,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT product_id FROM basket_members) LEFT JOIN shared_baskets ON product_a = product_id
    GROUP BY product_id
), scores AS (
    SELECT *, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT product_id, neighbour_count, strength, n, step + 1,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(strength = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT product_b AS product_id, sum(score * pair_count / strength) AS inflow
        FROM scores s JOIN shared_baskets ON product_a = s.product_id
        GROUP BY product_b
    ) USING (product_id)
    WHERE step < 10
)
SELECT product_id, neighbour_count, strength, score FROM scores WHERE step = 10
