-- The customer snapshots that the history is built from.
SELECT * FROM raw_customers
