WITH RECURSIVE on_time AS (
    SELECT key_value, snapshot_date, tracked, updated_at,
           row_number() OVER (PARTITION BY key_value ORDER BY snapshot_date) AS step
    FROM snapshot_rows
    WHERE dimension = 'customers' AND usable AND place = 1
      AND snapshot_date NOT IN (SELECT DISTINCT snapshot_date FROM raw_customers ORDER BY 1 DESC LIMIT 1 OFFSET 1)
), walk AS (
    SELECT key_value, step, o AS opener FROM on_time o WHERE step = 1
    UNION ALL
    SELECT o.key_value, o.step,
           if(o.tracked IS DISTINCT FROM k.opener.tracked AND o.updated_at >= k.opener.updated_at, o, k.opener)
    FROM walk k JOIN on_time o ON o.key_value = k.key_value AND o.step = k.step + 1
), unrepaired AS (
    SELECT key_value AS customer_id, opener.snapshot_date AS snapshot_date, opener.updated_at AS valid_from,
           lead(opener.updated_at) OVER (PARTITION BY key_value ORDER BY step) AS valid_to
    FROM walk
    WHERE opener.step = step
)
SELECT customer_id, snapshot_date,
       CASE WHEN a.valid_from IS NULL THEN 'added'
            WHEN b.valid_from IS NULL THEN 'removed'
            WHEN a.valid_to IS DISTINCT FROM b.valid_to THEN 'retimed' END AS action,
       coalesce(a.valid_from, b.valid_from) AS valid_from, a.valid_to AS old_valid_to, b.valid_to AS new_valid_to
FROM unrepaired a FULL JOIN scd2_customers b USING (customer_id, snapshot_date)
WHERE action IS NOT NULL
