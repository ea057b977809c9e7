SELECT year(full_date)::INT AS year_number, month(full_date)::INT AS month_number, channel_name,
       sum(total_amount) AS revenue, count(*) AS orders
FROM orders_wide
GROUP BY ALL
