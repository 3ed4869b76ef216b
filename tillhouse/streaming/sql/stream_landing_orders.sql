WITH records AS (
    SELECT file_id, line_no, landed_at,
           try_cast(fields[list_position(names, 'order_id')] AS BIGINT) AS order_id,
           try_cast(fields[list_position(names, 'customer_id')] AS BIGINT) AS customer_id,
           try_cast(fields[list_position(names, 'store_id')] AS BIGINT) AS store_id,
           fields[list_position(names, 'order_date')] AS order_date_raw,
           fields[list_position(names, 'status')] AS status,
           fields[list_position(names, 'channel')] AS channel
    FROM uploaded_lines
    WHERE file_name = 'orders.csv' AND is_accepted AND reason IS NULL
)
SELECT *, parse_time(order_date_raw) AS order_date FROM records
