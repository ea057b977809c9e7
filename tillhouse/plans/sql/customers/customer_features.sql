WITH favourites AS (
    SELECT customer_id, first(channel_name ORDER BY n DESC, channel_name) AS preferred_channel
    FROM (SELECT customer_id, channel_name, count(*) AS n FROM orders_wide GROUP BY ALL)
    GROUP BY ALL
)
SELECT customer_id, age_range, country, signup_date, max(full_date) AS last_purchase_date,
       ((SELECT max(full_date) + 1 FROM orders_wide) - max(full_date))::INT AS recency_days,
       count(*) AS frequency, sum(total_amount) AS monetary,
       (monetary * 100)::HUGEINT / (frequency * 100) AS avg_order_value,
       greatest(last_purchase_date - signup_date, 0)::INT AS tenure_days, preferred_channel,
       round(10000 * count(*) FILTER (is_discounted) / count(*)) / 100 AS discount_usage_pct
FROM orders_wide
JOIN favourites USING (customer_id)
GROUP BY customer_id, age_range, country, signup_date, preferred_channel
