SELECT year_number, month_number, strftime(full_date, '%Y-%m') AS year_month, sum(net_amount) AS revenue,
       count(DISTINCT sale_id) AS orders, sum(quantity)::BIGINT AS quantity,
       min(full_date) AS first_date, max(full_date) AS last_date, count(DISTINCT full_date) AS active_days
FROM sales_wide
GROUP BY ALL
