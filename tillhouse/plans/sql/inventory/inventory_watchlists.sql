WITH listed AS (
    SELECT 'top_stock' AS list_name, row_number() OVER (ORDER BY stock_quantity DESC, product_id) AS place, *
    FROM turnover_groups
    UNION ALL SELECT 'top_turnover', row_number() OVER (ORDER BY inventory_turnover DESC NULLS LAST, product_id), *
    FROM turnover_groups
    UNION ALL SELECT 'slow_movers', row_number() OVER (ORDER BY stock_quantity DESC, product_id), *
    FROM turnover_groups WHERE inventory_group = 'High Stock - Low Turnover'
)
SELECT list_name, place::INT AS position, product_id, product_name, stock_quantity, avg_stock, quantity_sold, inventory_turnover
FROM listed
JOIN (SELECT product_id, avg(stock_quantity) AS avg_stock FROM inventory_wide GROUP BY ALL) USING (product_id)
WHERE place <= 10
