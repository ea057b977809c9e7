SELECT dimension, member, sum(stock_quantity)::BIGINT AS total_stock, avg(stock_quantity) AS avg_stock,
       count(DISTINCT product_id) AS products
FROM inventory_wide UNPIVOT (member FOR dimension IN (category, country))
GROUP BY ALL
