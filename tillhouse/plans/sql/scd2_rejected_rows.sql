SELECT dimension, row_id, r.snapshot_date, r.key_value, r.updated_at_raw,
       CASE WHEN r.key_value IS NULL THEN 'null_key'
            WHEN r.updated_at IS NULL THEN 'bad_timestamp'
            WHEN r.place > 1 THEN 'duplicate_key'
            WHEN verdict = 'stale' THEN 'stale' END AS reason
FROM snapshot_rows r LEFT JOIN judged_winners USING (dimension, row_id)
WHERE reason IS NOT NULL
