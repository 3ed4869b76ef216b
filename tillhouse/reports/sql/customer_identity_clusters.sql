WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM raw_customers
    WHERE customer_id IS NOT NULL
), real_addresses AS (
    SELECT * FROM holdings WHERE address <> '' QUALIFY count(*) OVER (PARTITION BY address) <= 10
), reached AS (
    SELECT customer_id, customer_id AS other FROM holdings
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN real_addresses a ON a.customer_id = r.other JOIN real_addresses b USING (address)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
