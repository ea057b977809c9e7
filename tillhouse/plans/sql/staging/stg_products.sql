SELECT * EXCLUDE (errors), errors = '' AS is_valid, errors AS validation_errors
FROM (
    SELECT *, concat_ws('; ',
        if(product_id IS NULL, 'invalid product_id', NULL),
        if(product_name IS NULL, 'missing product_name', NULL),
        if(catalog_price > 0, NULL, 'catalog_price <= 0'),
        if(cost_price >= 0, NULL, 'cost_price < 0'),
        if(cost_price > catalog_price, 'cost_price > catalog_price', NULL)) AS errors
    FROM (
        SELECT row_id,
               (SELECT as_integer FROM field_readings WHERE field = r.product_id) AS product_id,
               (SELECT as_text FROM field_readings WHERE field = r.product_name) AS product_name,
               (SELECT as_title FROM field_readings WHERE field = r.category) AS category,
               (SELECT as_title FROM field_readings WHERE field = r.brand) AS brand,
               (SELECT as_title FROM field_readings WHERE field = r.color) AS color,
               (SELECT as_upper FROM field_readings WHERE field = r.size) AS size,
               (SELECT as_price FROM field_readings WHERE field = r.catalog_price) AS catalog_price,
               (SELECT as_price FROM field_readings WHERE field = r.cost_price) AS cost_price,
               (SELECT as_title FROM field_readings WHERE field = r.gender) AS gender,
               source_file, loaded_at, batch_id
        FROM raw_products r
    )
)
