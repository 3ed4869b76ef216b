WITH loads AS (
    SELECT table_name, load_date, count(*) AS row_count
    FROM (
        SELECT 'orders' AS table_name, load_date FROM raw_orders
        UNION ALL SELECT 'order_items', load_date FROM raw_order_items
        UNION ALL SELECT 'payments', load_date FROM raw_payments
        UNION ALL SELECT 'returns', load_date FROM raw_returns
    )
    GROUP BY ALL
), spans AS (
    SELECT table_name, min(load_date) AS first_load, max(max(load_date)) OVER () AS last_load FROM loads GROUP BY 1
), nights AS (
    SELECT table_name, load_date, coalesce(row_count, 0) AS row_count
    FROM (SELECT table_name, unnest(generate_series(first_load, last_load, INTERVAL 1 DAY))::DATE AS load_date FROM spans)
    LEFT JOIN loads USING (table_name, load_date)
)
SELECT n.table_name, n.load_date, n.row_count, median(e.row_count::DOUBLE) AS usual_rows,
       CASE WHEN n.row_count = 0 AND usual_rows > 0 THEN 'missing'
            WHEN coalesce(abs(n.row_count - usual_rows), 0) < 20 THEN 'ok'
            WHEN n.row_count * 2 < usual_rows THEN 'short'
            WHEN n.row_count > usual_rows * 2 THEN 'surge'
            ELSE 'ok' END AS status
FROM nights n LEFT JOIN nights e ON e.table_name = n.table_name AND n.load_date - e.load_date IN (7, 14, 21, 28)
GROUP BY n.table_name, n.load_date, n.row_count
