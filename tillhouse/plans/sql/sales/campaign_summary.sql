SELECT coalesce(campaign_name, 'No Campaign / Unmapped') AS campaign_name, count(*) AS line_items,
       sum(net_amount) AS revenue, sum(gross_profit) AS gross_profit
FROM fact_sales
LEFT JOIN dim_campaign USING (campaign_key)
GROUP BY ALL
