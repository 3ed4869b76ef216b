SELECT order_id, count(*) AS valid_item_count, sum(gross_amount) AS order_gross_amount,
       sum(net_amount) AS order_net_amount
FROM fct_order_items
GROUP BY order_id
