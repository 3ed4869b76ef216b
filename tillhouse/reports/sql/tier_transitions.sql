WITH steps AS (
    SELECT *, lag(loyalty_tier) OVER earlier AS from_tier, row_number() OVER earlier AS step
    FROM scd2_customers
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY snapshot_date)
), stays AS (
    SELECT *, max(valid_from) FILTER (step = 1 OR from_tier IS DISTINCT FROM loyalty_tier) OVER (
        PARTITION BY customer_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS held_since
    FROM steps
)
SELECT date_trunc('month', valid_from)::DATE AS change_month, from_tier, loyalty_tier AS to_tier,
       count(*) AS move_count, avg(valid_from::DATE - held_since::DATE) AS avg_days_in_tier
FROM stays
WHERE step > 1 AND from_tier IS DISTINCT FROM loyalty_tier
GROUP BY ALL
