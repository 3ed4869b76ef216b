WITH positions AS (
    SELECT file_id, file_name, landed_at, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM expected_uploads
    WHERE lines[1] <> ''
), cells AS (
    SELECT file_id, unnest(fields) AS cell, generate_subscripts(fields, 1) AS place
    FROM uploaded_lines
    WHERE coalesce(reason, 'bad_number') = 'bad_number'
), filled AS (
    SELECT *, parse_time(cell) IS NOT NULL AND cell NOT LIKE '%/%' AS is_iso FROM cells WHERE cell IS NOT NULL
), typed AS (
    SELECT file_id, file_name, landed_at, column_name, place,
           CASE WHEN count(cell) = 0 THEN 'unknown'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                WHEN bool_and(is_iso AND length(cell) = 10) THEN 'date'
                WHEN bool_and(is_iso) THEN 'timestamp'
                ELSE 'string' END AS inferred_type
    FROM positions LEFT JOIN filled USING (file_id, place)
    GROUP BY file_id, file_name, landed_at, column_name, place
)
SELECT file_name, column_name, inferred_type, count(DISTINCT file_id) AS file_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM typed
GROUP BY ALL
