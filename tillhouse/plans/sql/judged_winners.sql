-- Each key's winning rows, judged one after another against the version then open.
WITH RECURSIVE winners AS (
    SELECT *, row_number() OVER (PARTITION BY dimension, key_value ORDER BY snapshot_date) AS step
    FROM snapshot_rows
    WHERE usable AND place = 1
), walk AS (
    SELECT *, 'new' AS verdict, tracked AS open_values, updated_at AS open_since FROM winners WHERE step = 1
    UNION ALL
    SELECT w.*,
           CASE WHEN w.tracked IS NOT DISTINCT FROM k.open_values THEN 'unchanged'
                WHEN w.updated_at < k.open_since THEN 'stale'
                ELSE 'changed' END AS outcome,
           if(outcome = 'changed', w.tracked, k.open_values),
           if(outcome = 'changed', w.updated_at, k.open_since)
    FROM walk k
    JOIN winners w ON w.dimension = k.dimension AND w.key_value = k.key_value AND w.step = k.step + 1
)
SELECT * FROM walk
