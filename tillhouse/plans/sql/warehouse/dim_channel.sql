SELECT row_number() OVER (ORDER BY channel) AS channel_key, channel AS channel_name,
       first(description ORDER BY row_id) FILTER (description IS NOT NULL) AS channel_description,
       if(bool_and(feed = 'campaigns'), 'Marketing', 'Sales') AS channel_type
FROM staged_rows
WHERE channel IS NOT NULL
GROUP BY channel
