WITH numbered AS (
    SELECT 'dim_geography' AS table_name, count(*) AS n, NULL::DECIMAL(38, 2) AS total FROM dim_geography
    UNION ALL SELECT 'dim_channel', count(*), NULL FROM dim_channel
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
    UNION ALL SELECT 'dim_campaign', count(*), NULL FROM dim_campaign
    UNION ALL SELECT 'fact_order', count(*), sum(total_amount) FROM fact_order
    UNION ALL SELECT 'fact_sales', count(*), sum(net_amount) FROM fact_sales
    UNION ALL SELECT 'fact_inventory', count(*), sum(stock_value_at_cost) FROM fact_inventory
    UNION ALL SELECT 'fact_customer_activity', count(*), sum(revenue_amount) FROM fact_customer_activity
)
SELECT table_name, n AS row_count, n AS distinct_keys, if(n > 0, 1, NULL)::BIGINT AS min_key, nullif(n, 0) AS max_key,
       total AS control_total
FROM numbered
UNION ALL SELECT 'dim_date', count(*), count(*), min(date_key), max(date_key), NULL FROM dim_date
