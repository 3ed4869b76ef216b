WITH calendar AS (
    SELECT store_id, unnest(generate_series(DATE '2025-03-01', DATE '2026-08-31', INTERVAL 1 DAY))::DATE AS sales_day
    FROM raw_stores
), sold AS (
    SELECT store_id, order_date::DATE AS sold_on, count(*) AS n, sum(order_net_amount) AS net FROM fct_orders GROUP BY ALL
)
SELECT c.store_id, sales_day,
       coalesce(sum(n) FILTER (sold_on = sales_day), 0)::BIGINT AS order_count,
       coalesce(sum(net) FILTER (sold_on = sales_day), 0) AS net_amount,
       coalesce(sum(net) FILTER (sales_day - sold_on < 7), 0) AS net_7d,
       coalesce(sum(net) FILTER (sales_day - sold_on < 28), 0) AS net_28d,
       coalesce(sum(net) FILTER (sold_on >= date_trunc('month', sales_day)), 0) AS net_month_to_date,
       coalesce(sum(net) FILTER (sales_day - sold_on = 364), 0) AS net_last_year
FROM calendar c LEFT JOIN sold s ON s.store_id = c.store_id AND sold_on <= sales_day
GROUP BY ALL
