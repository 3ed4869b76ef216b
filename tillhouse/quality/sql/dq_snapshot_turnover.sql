WITH calendar AS (
    SELECT dimension, snapshot_date, lag(snapshot_date) OVER (PARTITION BY dimension ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT dimension, snapshot_date FROM snapshot_rows)
), present AS (
    SELECT DISTINCT dimension, snapshot_date, key_value,
           min(snapshot_date) OVER (PARTITION BY dimension, key_value) AS first_seen
    FROM snapshot_rows
    WHERE key_value IS NOT NULL
), expected AS (
    SELECT c.dimension, c.snapshot_date, key_value, true AS was_there
    FROM calendar c JOIN present p ON p.dimension = c.dimension AND p.snapshot_date = c.earlier
)
SELECT dimension, snapshot_date, count(first_seen) AS key_count,
       count(*) FILTER (first_seen = snapshot_date) AS new_keys,
       count(*) FILTER (first_seen < snapshot_date AND was_there IS NULL) AS returning_keys,
       count(*) FILTER (was_there AND first_seen IS NULL) AS missing_keys,
       missing_keys / nullif(count(was_there), 0) AS missing_share
FROM calendar
LEFT JOIN (SELECT * FROM present FULL JOIN expected USING (dimension, snapshot_date, key_value))
    USING (dimension, snapshot_date)
GROUP BY dimension, snapshot_date
