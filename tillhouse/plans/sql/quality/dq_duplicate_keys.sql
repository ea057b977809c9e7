WITH raw_keys AS (
    SELECT 'customers' AS table_name, row_id, [coalesce(customer_id, '')] AS parts FROM raw_customers
    UNION ALL SELECT 'products', row_id, [coalesce(product_id, '')] FROM raw_products
    UNION ALL SELECT 'sales', row_id, [coalesce(sale_id, '')] FROM raw_sales
    UNION ALL SELECT 'salesitems', row_id, [coalesce(item_id, '')] FROM raw_salesitems
    UNION ALL SELECT 'campaigns', row_id, [coalesce(campaign_id, '')] FROM raw_campaigns
    UNION ALL SELECT 'stock', row_id, [coalesce(product_id, ''), coalesce(country, '')] FROM raw_stock
), repeated AS (
    SELECT table_name, parts, count(*) AS n, min(row_id) AS first_row FROM raw_keys GROUP BY ALL HAVING n > 1
)
SELECT 'raw' AS layer_name, table_name, 'duplicate key: ' || natural_key AS rule_name,
       coalesce(sum(n), 0)::BIGINT AS issue_count,
       coalesce(array_to_string(list(array_to_string(parts, ':') ORDER BY first_row)[:5], ', '), '') AS sample_values
FROM source_overview
LEFT JOIN repeated USING (table_name)
WHERE table_name <> 'channels'
GROUP BY table_name, natural_key
