WITH RECURSIVE calendar AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS step FROM raw_products GROUP BY snapshot_date
), offers AS (
    SELECT * FROM snapshot_rows WHERE dimension = 'products' AND place = 1
), walk AS (
    SELECT DISTINCT key_value, 0::BIGINT AS step, NULL::BIGINT AS row_id, NULL::VARCHAR AS event,
           NULL::VARCHAR[] AS open_values, NULL::TIMESTAMP AS since
    FROM offers
    UNION ALL
    SELECT k.key_value, c.step, o.row_id,
           CASE WHEN o.row_id IS NULL AND k.open_values IS NOT NULL THEN 'deletion'
                WHEN o.usable IS NOT TRUE THEN NULL
                WHEN k.since IS NULL THEN 'first'
                WHEN k.open_values IS NULL THEN 'return'
                WHEN o.tracked IS DISTINCT FROM k.open_values AND o.updated_at >= k.since THEN 'change'
           END AS happened,
           CASE WHEN happened IS NULL THEN k.open_values ELSE o.tracked END,
           CASE WHEN happened IS NULL THEN k.since
                WHEN happened IN ('deletion', 'return') THEN greatest(c.snapshot_date::TIMESTAMP, k.since)
                ELSE o.updated_at END
    FROM walk k
    JOIN calendar c ON c.step = k.step + 1
    LEFT JOIN offers o ON o.key_value = k.key_value AND o.snapshot_date = c.snapshot_date
), spans AS (
    SELECT row_id, since AS valid_from, lead(since) OVER steps AS valid_to, lead(event) OVER steps AS closed_by
    FROM walk
    WHERE event IS NOT NULL
    WINDOW steps AS (PARTITION BY key_value ORDER BY step)
)
SELECT product_id, snapshot_date, product_name, category, unit_price,
       valid_from, valid_to, valid_to IS NULL AS is_current, closed_by
FROM raw_products JOIN spans USING (row_id)
