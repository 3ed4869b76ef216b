WITH newest AS (
    SELECT w.*, lag(open_values) OVER steps AS was, lag(open_since) OVER steps AS previous_valid_from
    FROM judged_winners w
    WHERE dimension = 'customers'
    WINDOW steps AS (PARTITION BY key_value ORDER BY step)
    QUALIFY verdict IN ('new', 'changed') AND snapshot_date = (SELECT max(snapshot_date) FROM raw_customers)
)
SELECT key_value AS customer_id, verdict AS change, updated_at, previous_valid_from,
       CASE WHEN verdict = 'changed' THEN array_to_string(list_filter(
           ['first_name', 'last_name', 'email', 'loyalty_tier'], lambda name, i: tracked[i] IS DISTINCT FROM was[i]
       ), ',') END AS changed_columns
FROM newest
