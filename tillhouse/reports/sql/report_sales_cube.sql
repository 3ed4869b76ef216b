SELECT grouping(order_month, s.region, order_channel, category)::INTEGER AS rolled_up,
       order_month, s.region, order_channel, category,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
       sum(gross_amount) AS gross_amount, coalesce(sum(net_amount), 0) AS net_amount
FROM sales_lines s
GROUP BY CUBE (order_month, s.region, order_channel, category)
HAVING count(*) > 0
