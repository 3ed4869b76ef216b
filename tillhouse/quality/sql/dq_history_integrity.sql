WITH compared AS (
    SELECT *, count(*) OVER (PARTITION BY dimension, key_value) AS versions_of_key,
           count(*) FILTER (is_current) OVER (PARTITION BY dimension, key_value) AS open_of_key,
           row_number() OVER in_order > 1 AND coalesce(valid_from < lag(valid_to) OVER in_order, true) AS overlapping,
           scd_hash = lag(scd_hash) OVER in_order AS same_hash
    FROM snapshot_rows JOIN opened_versions USING (dimension, row_id)
    WINDOW in_order AS (PARTITION BY dimension, key_value ORDER BY snapshot_date)
)
SELECT dimension, count(DISTINCT key_value) AS key_count, coalesce(max(versions_of_key), 0) AS max_versions_per_key,
       count(DISTINCT key_value) FILTER (open_of_key > 1) AS duplicate_current_keys,
       count(key_value) AS total_versions, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (valid_to < valid_from) AS reversed_versions,
       count(*) FILTER (overlapping) AS overlapping_versions,
       count(*) FILTER (valid_to = valid_from) AS zero_length_versions,
       count(*) FILTER (same_hash) AS changes_with_same_hash,
       duplicate_current_keys + reversed_versions + overlapping_versions = 0 AS passed
FROM (VALUES ('customers'), ('products')) AS dimensions(dimension) LEFT JOIN compared USING (dimension)
GROUP BY dimension
