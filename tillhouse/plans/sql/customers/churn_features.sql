SELECT customer_id, frequency, monetary, avg_order_value, tenure_days, discount_usage_pct,
       (dense_rank() OVER (ORDER BY age_range) - 1)::INT AS age_range_enc,
       (dense_rank() OVER (ORDER BY country) - 1)::INT AS country_enc,
       (dense_rank() OVER (ORDER BY preferred_channel) - 1)::INT AS channel_enc,
       (recency_days > 60)::INT AS churn
FROM customer_features
WHERE age_range IS NOT NULL
