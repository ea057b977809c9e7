SELECT dimension, member, sum(net_amount) AS revenue, sum(gross_profit) AS profit, sum(quantity)::BIGINT AS quantity,
       count(DISTINCT sale_id) AS orders, sum(net_amount) / count(DISTINCT sale_id) AS aov,
       profit / nullif(revenue, 0) AS profit_margin, avg(discount_percent) AS avg_discount_percent
FROM (SELECT *, channel_name AS channel FROM sales_wide) UNPIVOT (member FOR dimension IN (country, channel, category))
GROUP BY dimension, member
