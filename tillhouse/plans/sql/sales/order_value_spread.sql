SELECT dimension, member, count(*) AS orders, avg(order_value) AS mean_value, stddev_samp(order_value) AS std_dev
FROM (
    SELECT 'channel' AS dimension, channel_name AS member, sale_id, sum(net_amount) AS order_value
    FROM sales_wide GROUP BY ALL
    UNION ALL SELECT 'country', country, sale_id, sum(net_amount) FROM sales_wide GROUP BY ALL
)
GROUP BY ALL
