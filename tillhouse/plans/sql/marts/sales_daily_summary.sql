SELECT full_date, coalesce(o.revenue, 0) AS revenue, coalesce(o.orders, 0) AS orders, o.revenue / o.orders AS aov,
       coalesce(l.revenue, 0) AS line_revenue, coalesce(l.units, 0) AS quantity_sold, coalesce(l.profit, 0) AS gross_profit
FROM (SELECT full_date, sum(total_amount) AS revenue, count(*) AS orders FROM orders_wide GROUP BY ALL) o
FULL JOIN (
    SELECT full_date, sum(net_amount) AS revenue, sum(quantity)::BIGINT AS units, sum(gross_profit) AS profit
    FROM sales_wide GROUP BY ALL
) l USING (full_date)
