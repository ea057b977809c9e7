SELECT inventory_group, count(*) AS products, sum(stock_quantity)::BIGINT AS total_stock,
       sum(quantity_sold)::BIGINT AS quantity_sold, sum(revenue) AS revenue, sum(profit) AS profit
FROM turnover_groups
GROUP BY ALL
