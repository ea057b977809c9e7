SELECT *
FROM (SELECT column_name, table_name, missing_rate FROM missing_profile)
PIVOT (max(missing_rate) FOR table_name IN ('customers', 'products', 'sales', 'salesitems', 'stock', 'campaigns', 'channels'))
