SELECT strftime(coalesce(signed_up, sale_date), '%Y%m%d')::INT AS activity_date_key, customer_key,
       count(*) FILTER (feed = 'customers') AS signup_count, count(*) FILTER (feed = 'sales') AS order_count,
       coalesce(sum(total_amount), 0) AS revenue_amount
FROM (SELECT feed, customer_id, signup_date AS signed_up, sale_date, total_amount FROM staged_rows WHERE is_valid)
JOIN dim_customer USING (customer_id)
GROUP BY ALL
