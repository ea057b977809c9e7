-- Every order header with its day, channel and customer.
SELECT f.*, full_date, channel_name, customer_id, age_range, signup_date, country
FROM fact_order f
JOIN dim_customer USING (customer_key)
JOIN dim_geography USING (geography_key)
JOIN dim_channel USING (channel_key)
JOIN dim_date ON sale_date_key = date_key
