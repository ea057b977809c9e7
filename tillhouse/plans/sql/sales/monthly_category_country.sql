SELECT year_number, month_number, category, country, sum(gross_amount) AS total_gross,
       sum(discount_amount) AS total_discount, sum(net_amount) AS total_net, sum(gross_profit) AS total_profit
FROM sales_wide
GROUP BY ALL
ORDER BY total_net DESC
