SELECT l.item_id, l.sale_id, strftime(l.sale_date, '%Y%m%d')::INT AS sale_date_key,
       customer_key, product_key, channel_key, campaign_key, quantity, original_price, unit_price,
       quantity * original_price AS gross_amount, item_total AS net_amount,
       gross_amount - net_amount AS discount_amount, discount_percent,
       quantity * cost_price AS cost_amount, net_amount - cost_amount AS gross_profit, l.is_discounted
FROM stg_salesitems l
JOIN stg_sales h USING (sale_id)
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_channel ON l.channel = channel_name
JOIN (SELECT DISTINCT row_id, campaign_key FROM attribute_campaign) a ON a.row_id = l.row_id
WHERE l.is_valid AND h.is_valid
