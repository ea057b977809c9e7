-- All seven staging tables in one, by feed.
SELECT 'customers' AS feed, * FROM stg_customers
UNION ALL BY NAME SELECT 'products' AS feed, * FROM stg_products
UNION ALL BY NAME SELECT 'sales' AS feed, * FROM stg_sales
UNION ALL BY NAME SELECT 'salesitems' AS feed, * FROM stg_salesitems
UNION ALL BY NAME SELECT 'stock' AS feed, * FROM stg_stock
UNION ALL BY NAME SELECT 'campaigns' AS feed, * FROM stg_campaigns
UNION ALL BY NAME SELECT 'channels' AS feed, * FROM stg_channels
