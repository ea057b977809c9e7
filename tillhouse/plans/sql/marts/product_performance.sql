SELECT attribute, member, sum(net_amount) AS revenue, sum(quantity)::BIGINT AS quantity_sold,
       sum(gross_profit) AS gross_profit, count(DISTINCT sale_id) AS orders, count(DISTINCT product_key) AS products_sold,
       sum(gross_profit) / nullif(sum(net_amount), 0) AS gross_margin
FROM (SELECT * FROM fact_sales JOIN dim_product USING (product_key))
UNPIVOT INCLUDE NULLS (member FOR attribute IN (category, brand, size, color, gender))
GROUP BY ALL
