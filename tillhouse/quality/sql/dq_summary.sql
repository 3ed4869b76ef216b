SELECT check_name, count(load_date) AS row_count, count(*) FILTER (is_bad) AS bad_rows,
       count(load_date) - count(is_bad) AS unknown_rows, bad_rows / nullif(row_count, 0) AS bad_rate
FROM (VALUES ('invalid_line'), ('bad_settlement'), ('orphaned_return'), ('undated_order')) AS checks (check_name)
LEFT JOIN defect_flags USING (check_name)
GROUP BY check_name
