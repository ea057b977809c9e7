WITH tags AS (
    SELECT DISTINCT c.*, unnest([lower(campaign_name), lower(channel_name)]) AS tag
    FROM dim_campaign c LEFT JOIN dim_channel USING (channel_key)
), claims AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS full_date FROM tags WHERE tag IS NOT NULL
), sold AS (
    SELECT lower(channel_campaigns) AS tag, sale_date AS full_date, count(*) AS line_count, sum(item_total) AS revenue
    FROM stg_salesitems WHERE is_valid GROUP BY ALL
)
SELECT tag, full_date, campaign_id, campaign_name, count(*) OVER rivals AS claimants,
       arg_min(campaign_id, campaign_key) OVER rivals AS winner_campaign_id, coalesce(line_count, 0) AS matching_lines,
       if(campaign_id = winner_campaign_id, 0, matching_lines) AS lines_lost,
       if(campaign_id = winner_campaign_id, 0, coalesce(revenue, 0))::DECIMAL(38, 2) AS revenue_lost
FROM claims LEFT JOIN sold USING (tag, full_date)
WINDOW rivals AS (PARTITION BY tag, full_date)
QUALIFY claimants > 1
