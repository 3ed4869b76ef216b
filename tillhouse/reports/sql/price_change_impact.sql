WITH changes AS (
    SELECT product_id, snapshot_date, valid_from::DATE AS change_day,
           lag(unit_price) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS old_price, unit_price AS new_price
    FROM scd2_products
    QUALIFY old_price <> new_price
)
SELECT c.*,
       coalesce(sum(quantity) FILTER (change_day - order_day BETWEEN 1 AND 28), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (order_day - change_day BETWEEN 0 AND 27), 0)::BIGINT AS units_after,
       coalesce(sum(net_amount) FILTER (change_day - order_day BETWEEN 1 AND 28), 0) AS net_before,
       coalesce(sum(net_amount) FILTER (order_day - change_day BETWEEN 0 AND 27), 0) AS net_after
FROM changes c LEFT JOIN sales_lines USING (product_id)
GROUP BY ALL
