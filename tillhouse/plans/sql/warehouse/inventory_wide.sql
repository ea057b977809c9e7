SELECT product_key, geography_key, stock_quantity, product_id, product_name, category, brand, color, size, country
FROM latest_stock
