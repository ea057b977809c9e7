SELECT * EXCLUDE (errors), errors = '' AS is_valid, errors AS validation_errors
FROM (
    SELECT *, concat_ws('; ',
        if(country IS NULL, 'missing country', NULL),
        if(product_id IS NULL, 'invalid product_id', NULL),
        if(stock_quantity >= 0, NULL, 'stock_quantity < 0')) AS errors
    FROM (
        SELECT row_id,
               (SELECT as_title FROM field_readings WHERE field = r.country) AS country,
               (SELECT as_integer FROM field_readings WHERE field = r.product_id) AS product_id,
               (SELECT as_integer FROM field_readings WHERE field = r.stock_quantity) AS stock_quantity,
               source_file, loaded_at, batch_id
        FROM raw_stock r
    )
)
