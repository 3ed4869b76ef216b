SELECT load_date, count(*) AS line_count, count(*) FILTER (is_valid) AS valid_lines,
       count(*) FILTER (NOT is_valid) AS invalid_lines, count(*) FILTER (is_valid IS NULL) AS unknown_lines,
       count(*) FILTER (is_orphaned_product) AS orphaned_lines,
       (SELECT coalesce(sum(p.gross_amount), 0) FROM priced_lines p WHERE p.load_date = l.load_date) AS gross_amount,
       (SELECT coalesce(sum(p.net_amount), 0) FROM priced_lines p WHERE p.load_date = l.load_date) AS net_amount
FROM loaded_lines l
GROUP BY load_date
