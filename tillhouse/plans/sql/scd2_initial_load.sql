SELECT * REPLACE (NULL::TIMESTAMP AS valid_to, true AS is_current)
FROM scd2_customers
WHERE snapshot_date = (SELECT min(snapshot_date) FROM raw_customers)
