SELECT metric,
       (row_number() OVER (
           PARTITION BY metric
           ORDER BY CASE metric WHEN 'revenue' THEN revenue WHEN 'profit' THEN profit ELSE quantity END DESC,
                    product_name, category, brand))::INT AS position,
       product_name, category, brand, revenue, profit, quantity
FROM (SELECT *, unnest(['revenue', 'profit', 'quantity']) AS metric FROM product_summary)
QUALIFY position <= 10
