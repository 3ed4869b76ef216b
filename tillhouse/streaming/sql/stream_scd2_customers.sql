SELECT * FROM scd2_customers
