SELECT *, (rank() OVER (PARTITION BY year_number, month_number ORDER BY customer_revenue DESC))::INT AS revenue_rank
FROM (SELECT year_number, month_number, customer_id, sum(net_amount) AS customer_revenue FROM sales_wide GROUP BY ALL)
QUALIFY revenue_rank <= 10
