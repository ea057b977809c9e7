-- The exact figures that approx_distinct_kpis estimates.
SELECT year_month, country, count(*) AS line_items, sum(net_amount) AS revenue, count(DISTINCT sale_id) AS orders,
       count(DISTINCT customer_key) AS active_customers, count(DISTINCT product_key) AS products_sold
FROM (SELECT *, strftime(full_date, '%Y-%m') AS year_month FROM sales_wide)
GROUP BY CUBE (year_month, country)
HAVING count(*) > 0
