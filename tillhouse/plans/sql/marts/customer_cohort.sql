SELECT cohort_month, months_since, cohort_size, active_customers, orders, revenue,
       active_customers / cohort_size AS retention
FROM (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
           ((year(full_date) - year(signup_date)) * 12 + month(full_date) - month(signup_date))::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, count(*) AS orders, sum(total_amount) AS revenue
    FROM orders_wide GROUP BY ALL
)
JOIN (SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS cohort_size FROM dim_customer GROUP BY ALL)
USING (cohort_month)
