SELECT strftime(loaded_at, '%Y%m%d')::INT AS snapshot_date_key, product_key, geography_key, stock_quantity,
       stock_quantity * cost_price AS stock_value_at_cost, stock_quantity * catalog_price AS stock_value_at_catalog
FROM stg_stock
JOIN dim_product USING (product_id)
JOIN dim_geography USING (country)
WHERE is_valid
