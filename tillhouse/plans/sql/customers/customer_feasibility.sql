SELECT min_sale_date, max_sale_date, (max_sale_date - min_sale_date)::INT AS span_days, max_sale_date + 1 AS snapshot_date,
       total_customers, active_customers, total_customers - active_customers AS inactive_customers,
       repeat_customers, 100 * repeat_customers / nullif(active_customers, 0) AS repeat_pct,
       churned_customers, 100 * churned_customers / nullif(active_customers, 0) AS churn_pct,
       coalesce(span_days >= 120 AND repeat_pct >= 10, false) AS churn_feasible,
       churn_feasible AND churned_customers >= 30 AND active_customers - churned_customers >= 30 AS can_model
FROM (
    SELECT (SELECT min(full_date) FROM orders_wide) AS min_sale_date, max(last_purchase_date) AS max_sale_date,
           (SELECT count(*) FROM dim_customer) AS total_customers, count(*) AS active_customers,
           count(*) FILTER (frequency >= 2) AS repeat_customers, count(*) FILTER (recency_days > 60) AS churned_customers
    FROM customer_features
)
