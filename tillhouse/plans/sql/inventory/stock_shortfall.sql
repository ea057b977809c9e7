SELECT product_id, product_name, country, total_sold, current_stock, current_stock - total_sold AS stock_diff
FROM (SELECT product_key, country, sum(quantity)::BIGINT AS total_sold FROM sales_wide GROUP BY ALL)
JOIN (SELECT product_key, product_id, product_name, country, max(stock_quantity) AS current_stock FROM inventory_wide GROUP BY ALL)
USING (product_key, country)
WHERE stock_diff < 10
ORDER BY stock_diff
