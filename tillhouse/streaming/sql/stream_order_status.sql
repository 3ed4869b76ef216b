WITH steps AS (
    SELECT *, status IS DISTINCT FROM lag(status, 1, status) OVER (PARTITION BY order_id ORDER BY change_id) AS switches
    FROM (SELECT DISTINCT * FROM raw_order_changes WHERE order_id IS NOT NULL)
)
SELECT order_id, count(*) AS change_count, max(change_id) AS latest_change_id,
       first(status ORDER BY change_id) AS first_status, last(status ORDER BY change_id) AS latest_status,
       count(*) FILTER (switches) AS status_switches,
       coalesce(
           min(change_id) FILTER (status = 'cancelled') < max(change_id) FILTER (status IS DISTINCT FROM 'cancelled'),
           false
       ) AS was_reopened
FROM steps
GROUP BY order_id
