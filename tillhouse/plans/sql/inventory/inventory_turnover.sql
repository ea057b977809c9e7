SELECT product_id, product_name, category, brand, stock_quantity, coalesce(sum(quantity), 0)::BIGINT AS quantity_sold,
       coalesce(sum(net_amount), 0) AS revenue, coalesce(sum(gross_profit), 0) AS profit,
       quantity_sold / nullif(stock_quantity, 0) AS inventory_turnover
FROM (
    SELECT product_key, product_id, product_name, category, brand, sum(stock_quantity)::BIGINT AS stock_quantity
    FROM inventory_wide WHERE category IS NOT NULL AND brand IS NOT NULL GROUP BY ALL
)
LEFT JOIN fact_sales USING (product_key)
GROUP BY product_id, product_name, category, brand, stock_quantity
