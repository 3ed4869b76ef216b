WITH loads AS (
    SELECT check_name, load_date, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows
    FROM defect_flags
    GROUP BY ALL
)
SELECT l.*, l.bad_rows / l.row_count AS bad_rate, sum(b.bad_rows) / sum(b.row_count) AS baseline_rate,
       coalesce(l.bad_rows >= 5 AND l.bad_rows * sum(b.row_count) > 2 * sum(b.bad_rows) * l.row_count, false) AS alert
FROM loads l LEFT JOIN loads b ON b.check_name = l.check_name AND l.load_date - b.load_date BETWEEN 1 AND 28
GROUP BY l.check_name, l.load_date, l.row_count, l.bad_rows
