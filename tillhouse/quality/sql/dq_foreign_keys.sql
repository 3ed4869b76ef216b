WITH tests (table_name, column_name) AS (VALUES
    ('orders', 'customer_id'), ('orders', 'store_id'), ('order_items', 'order_id'), ('order_items', 'product_id'),
    ('payments', 'order_id'), ('returns', 'order_id')
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
       coalesce(sum(n) FILTER (is_orphan), 0)::BIGINT AS orphan_rows,
       count(*) FILTER (is_orphan) AS orphan_keys,
       first(id ORDER BY n DESC, id) FILTER (is_orphan) AS top_orphan_key,
       coalesce(max(n) FILTER (is_orphan), 0) AS top_orphan_rows,
       orphan_rows = 0 AS passed
FROM tests LEFT JOIN foreign_key_counts USING (table_name, column_name)
GROUP BY table_name, column_name
