WITH winners AS (
    SELECT l.row_id, min(c.campaign_key) AS campaign_key
    FROM stg_salesitems l
    JOIN (SELECT * FROM dim_campaign LEFT JOIN dim_channel USING (channel_key)) c
      ON l.sale_date BETWEEN c.start_date AND c.end_date
     AND lower(l.channel_campaigns) IN (lower(c.campaign_name), lower(c.channel_name))
    GROUP BY ALL
)
SELECT row_id, item_id, sale_date, campaign_key, campaign_id
FROM stg_salesitems
LEFT JOIN winners USING (row_id)
LEFT JOIN dim_campaign USING (campaign_key)
WHERE is_valid
