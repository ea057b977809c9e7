SELECT discount_percent, count(*) AS transactions, sum(quantity)::BIGINT AS total_quantity, avg(quantity) AS avg_quantity,
       avg(gross_profit / nullif(net_amount, 0)) AS avg_profit_margin
FROM sales_wide
GROUP BY ALL
