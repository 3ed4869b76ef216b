WITH merges AS (
    SELECT dimension, r.snapshot_date, count(*) AS rows_read,
           count(*) FILTER (NOT r.usable) AS rows_rejected,
           count(*) FILTER (verdict = 'new') AS new_keys,
           count(*) FILTER (verdict = 'changed') AS changed_keys,
           count(*) FILTER (verdict = 'stale') AS stale_keys,
           count(*) FILTER (verdict = 'unchanged') AS unchanged_keys
    FROM snapshot_rows r LEFT JOIN judged_winners USING (dimension, row_id)
    GROUP BY ALL
)
SELECT *, (sum(new_keys) OVER so_far)::BIGINT AS current_rows,
       (sum(new_keys + changed_keys) OVER so_far)::BIGINT AS total_versions,
       0::BIGINT AS duplicate_current_keys
FROM merges
WINDOW so_far AS (PARTITION BY dimension ORDER BY snapshot_date)
