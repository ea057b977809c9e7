SELECT row_number() OVER (ORDER BY row_id) AS campaign_key, campaign_id, campaign_name, channel_key, start_date, end_date,
       strftime(start_date, '%Y%m%d')::INT AS start_date_key, strftime(end_date, '%Y%m%d')::INT AS end_date_key,
       discount_type, discount_value_raw, discount_percent_value, discount_amount_value
FROM (SELECT * FROM stg_campaigns WHERE is_valid QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY row_id) = 1)
LEFT JOIN dim_channel ON channel = channel_name
