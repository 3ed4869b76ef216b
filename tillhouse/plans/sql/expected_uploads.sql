-- The uploads under an expected name, split into lines.
SELECT file_id, drop_id, file_name, landed_at, expected_header,
       string_split(replace(regexp_replace(content, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)), chr(10)) AS lines,
       string_split(lines[1], ',') AS names,
       list_bool_and([
           len([name FOR name IN names IF name = wanted]) = 1 FOR wanted IN string_split(expected_header, ',')
       ]) AS is_accepted
FROM landing_files JOIN expected_files USING (file_name)
