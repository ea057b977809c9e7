WITH keyed AS (
    SELECT feed AS table_name,
           CASE feed WHEN 'customers' THEN customer_id WHEN 'sales' THEN sale_id WHEN 'salesitems' THEN item_id
                     WHEN 'campaigns' THEN campaign_id ELSE product_id END AS id,
           if(feed = 'stock', country, '') AS place
    FROM staged_rows
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, id, place) AS n FROM keyed
)
SELECT table_name, natural_key AS key_checked, row_count, count(*) FILTER (n > 1) AS duplicate_count,
       duplicate_count / nullif(row_count, 0) AS duplicate_rate,
       count(n) FILTER (id IS NULL OR place IS NULL) AS null_key_count,
       duplicate_count = 0 AS key_unique, if(key_unique, 'Keep', 'Deduplicate/quarantine') AS action
FROM source_overview LEFT JOIN counted USING (table_name)
WHERE table_name <> 'channels'
GROUP BY table_name, natural_key, row_count
