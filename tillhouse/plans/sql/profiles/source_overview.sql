SELECT 'customers' AS table_name, count(*) AS row_count, 4 AS source_fields, 'customer_id' AS natural_key,
       'Dimension source' AS warehouse_role
FROM raw_customers
UNION ALL SELECT 'products', count(*), 9, 'product_id', 'Dimension source' FROM raw_products
UNION ALL SELECT 'sales', count(*), 7, 'sale_id', 'Fact source' FROM raw_sales
UNION ALL SELECT 'salesitems', count(*), 13, 'item_id', 'Fact source' FROM raw_salesitems
UNION ALL SELECT 'stock', count(*), 3, 'product_id + country', 'Inventory snapshot source' FROM raw_stock
UNION ALL SELECT 'campaigns', count(*), 7, 'campaign_id', 'Campaign source' FROM raw_campaigns
UNION ALL SELECT 'channels', count(*), 2, 'channel', 'Lookup source' FROM raw_channels
