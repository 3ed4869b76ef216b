WITH latest AS (
    SELECT DISTINCT ON (drop_id, file_name) * FROM expected_uploads ORDER BY file_id DESC
), wanted AS (
    SELECT DISTINCT drop_id, unnest((SELECT list(e.file_name) FROM expected_files e)) AS file_name FROM landing_files
)
SELECT drop_id, file_name, file_id, coalesce(len([line FOR line IN lines[2:] IF line <> '']), 0) AS data_lines,
       CASE WHEN file_id IS NULL THEN 'missing'
            WHEN data_lines = 0 AND coalesce(lines[1], '') = '' THEN 'empty'
            WHEN lines[1] <> expected_header THEN 'bad_header'
            WHEN data_lines = 0 THEN 'no_rows'
            ELSE 'ok' END AS status,
       bool_and(status = 'ok') OVER (PARTITION BY drop_id) AS drop_ready
FROM wanted LEFT JOIN latest USING (drop_id, file_name)
