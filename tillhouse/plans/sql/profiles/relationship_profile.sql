WITH counts AS (
    SELECT child || '.' || id_column AS source, parent || '.' || id_column AS target,
           count(row_id) AS source_rows, count(*) FILTER (is_matched) AS matched_rows
    FROM feed_links GROUP BY ALL
    UNION ALL
    SELECT table_name || '.country', 'geography list', count(row_id), count(geography_key)
    FROM source_overview LEFT JOIN staged_rows ON feed = table_name LEFT JOIN dim_geography USING (country)
    WHERE table_name IN ('sales', 'customers', 'stock') GROUP BY ALL
    UNION ALL
    SELECT table_name || '.channel', 'channel dimension', count(row_id), count(channel_key)
    FROM source_overview LEFT JOIN staged_rows ON feed = table_name LEFT JOIN dim_channel ON channel = channel_name
    WHERE table_name IN ('sales', 'salesitems', 'campaigns') GROUP BY ALL
)
SELECT *, source_rows - matched_rows AS unmatched_rows, matched_rows / nullif(source_rows, 0) AS match_rate,
       if(unmatched_rows = 0, 'OK', 'Need Review') AS status
FROM counts
