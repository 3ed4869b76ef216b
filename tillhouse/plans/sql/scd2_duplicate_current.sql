SELECT dimension, snapshot_date, key_value, count(*) AS open_rows, count(DISTINCT tracked) AS distinct_states
FROM snapshot_rows
GROUP BY ALL
HAVING count(*) > 1
