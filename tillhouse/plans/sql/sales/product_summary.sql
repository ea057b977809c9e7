SELECT product_name, category, brand, sum(net_amount) AS revenue, sum(gross_profit) AS profit,
       sum(quantity)::BIGINT AS quantity, count(DISTINCT sale_id) AS orders, avg(discount_percent) AS avg_discount_percent,
       (profit * 100)::HUGEINT / nullif(revenue * 100, 0)::HUGEINT AS profit_margin
FROM sales_wide
WHERE category IS NOT NULL AND brand IS NOT NULL
GROUP BY product_name, category, brand
