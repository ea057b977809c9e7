SELECT product_id, coalesce(product_name, 'Unknown Product') AS product_name, coalesce(category, 'Unknown') AS category,
       coalesce(brand, 'Unknown') AS brand, coalesce(color, 'Unknown') AS color, size,
       coalesce(gender, 'Unisex/Unknown') AS gender, catalog_price, cost_price,
       (5 - list_count([p.product_name, p.category, p.brand, p.color, p.gender]))::INT AS filled_fields
FROM stg_products p
WHERE is_valid OR validation_errors = 'missing product_name'
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id) = 1
