WITH records AS (
    SELECT file_id, line_no,
           try_cast(fields[list_position(names, 'customer_id')] AS BIGINT) AS customer_id,
           fields[list_position(names, 'first_name')] AS first_name,
           fields[list_position(names, 'last_name')] AS last_name,
           fields[list_position(names, 'email')] AS email,
           fields[list_position(names, 'signup_date')] AS signup_date_raw,
           fields[list_position(names, 'loyalty_tier')] AS loyalty_tier,
           fields[list_position(names, 'updated_at')] AS updated_at_raw
    FROM uploaded_lines
    WHERE is_accepted AND reason IS NULL
      AND file_id IN (SELECT max(file_id) FROM landing_files WHERE file_name = 'customers.csv' GROUP BY drop_id)
)
SELECT *, parse_time(signup_date_raw) AS signup_date, parse_time(updated_at_raw) AS updated_at,
       email IS NULL AS email_is_null, loyalty_tier IS NULL AS loyalty_tier_is_null
FROM records
