SELECT sale_id, strftime(sale_date, '%Y%m%d')::INT AS sale_date_key, customer_key, channel_key, 1::BIGINT AS order_count,
       (SELECT count(*) FROM stg_salesitems l WHERE l.is_valid AND l.sale_id = h.sale_id) AS line_item_count,
       total_amount, is_discounted
FROM stg_sales h
JOIN dim_customer USING (customer_id)
JOIN dim_channel ON channel = channel_name
WHERE is_valid
