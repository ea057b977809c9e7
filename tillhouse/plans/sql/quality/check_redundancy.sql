WITH per_key AS (
    SELECT 'dim_date' AS table_name, count(*) AS n FROM dim_date GROUP BY full_date
    UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography GROUP BY country
    UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel GROUP BY channel_name
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer GROUP BY customer_id
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product GROUP BY product_id
    UNION ALL SELECT 'dim_campaign', count(*) FROM dim_campaign GROUP BY campaign_id
    UNION ALL SELECT 'fact_order', count(*) FROM fact_order GROUP BY sale_id
    UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales GROUP BY item_id
    UNION ALL SELECT 'fact_inventory', count(*) FROM fact_inventory GROUP BY snapshot_date_key, product_key, geography_key
    UNION ALL SELECT 'fact_customer_activity', count(*) FROM fact_customer_activity GROUP BY activity_date_key, customer_key
)
SELECT 'duplicate_keys' AS check_name, table_name, row_count AS base_rows, count(*) FILTER (n > 1) AS finding
FROM build_warehouse LEFT JOIN per_key USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'fan_out', 'fact_sales', count(*), (SELECT count(*) FROM sales_wide) - count(*) FROM fact_sales
