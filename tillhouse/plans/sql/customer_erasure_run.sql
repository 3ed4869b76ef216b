WITH exported AS (
    SELECT customer_id, count(*) AS bronze_rows, count(first_name) + count(last_name) + count(email) AS in_bronze,
           NOT bool_or(snapshot_date IN (SELECT DISTINCT snapshot_date FROM raw_customers ORDER BY 1 DESC LIMIT 2)) AS erased
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), versioned AS (
    SELECT customer_id, count(*) AS versions, count(first_name) + count(last_name) + count(email) + count(*) AS in_history
    FROM scd2_customers
    GROUP BY customer_id
), ordered AS (
    SELECT customer_id, count(*) AS placed, sum(order_net_amount) AS net, 2 * count(customer_name) AS in_orders
    FROM fct_orders
    GROUP BY customer_id
)
SELECT customer_id, erased, bronze_rows, coalesce(versions, 0) AS version_count, coalesce(placed, 0) AS order_count,
       coalesce(net, 0) AS net_amount,
       if(erased, 0, in_bronze + coalesce(in_history, 0) + coalesce(in_orders, 0)) AS personal_values
FROM exported LEFT JOIN versioned USING (customer_id) LEFT JOIN ordered USING (customer_id)
