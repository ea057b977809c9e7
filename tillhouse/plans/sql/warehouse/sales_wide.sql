SELECT f.*, product_name, category, brand, color, size, customer_id, age_range, channel_name, d.* EXCLUDE (date_key),
       country, coalesce(campaign_name, 'No Campaign') AS campaign_name
FROM fact_sales f
JOIN dim_product USING (product_key)
JOIN dim_customer USING (customer_key)
JOIN dim_geography USING (geography_key)
JOIN dim_channel USING (channel_key)
JOIN dim_date d ON sale_date_key = date_key
LEFT JOIN dim_campaign USING (campaign_key)
