SELECT row_number() OVER (ORDER BY row_id) AS product_key, product_id, product_name, category, brand, color, size,
       gender, catalog_price, cost_price,
       DATE '1900-01-01' AS effective_from, DATE '9999-12-31' AS effective_to, true AS is_current
FROM (SELECT * FROM stg_products WHERE is_valid QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id) = 1)
