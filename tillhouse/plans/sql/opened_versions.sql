SELECT dimension, row_id,
       sha256(coalesce(list_aggregate(tracked, 'string_agg', '||'), '')) AS scd_hash,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY dimension, key_value ORDER BY snapshot_date) AS valid_to,
       valid_to IS NULL AS is_current
FROM judged_winners
WHERE verdict IN ('new', 'changed')
