SELECT channel_name, campaign_id, w.campaign_name, count(*) AS line_items, count(DISTINCT sale_id) AS orders,
       sum(quantity)::BIGINT AS quantity_sold, sum(gross_amount) AS gross_sales, sum(discount_amount) AS discount_amount,
       sum(net_amount) AS revenue, sum(gross_profit) AS gross_profit,
       sum(discount_amount) / nullif(sum(gross_amount), 0) AS discount_rate
FROM sales_wide w
LEFT JOIN dim_campaign USING (campaign_key)
GROUP BY ALL
