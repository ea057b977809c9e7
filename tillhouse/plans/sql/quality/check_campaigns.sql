SELECT count(*) AS total_lines, count(campaign_id) AS campaign_lines, count(campaign_id) / nullif(count(*), 0) AS coverage,
       count(*) FILTER (f.channel_key <> c.channel_key) AS channel_mismatches
FROM fact_sales f
LEFT JOIN dim_campaign c USING (campaign_key)
