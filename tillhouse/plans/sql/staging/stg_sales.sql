SELECT * EXCLUDE (errors), errors = '' AS is_valid, errors AS validation_errors
FROM (
    SELECT *, concat_ws('; ',
        if(sale_id IS NULL, 'invalid sale_id', NULL),
        if(channel IS NULL, 'missing channel', NULL),
        if(is_discounted IS NULL, 'invalid discounted', NULL),
        if(total_amount >= 0, NULL, 'total_amount < 0'),
        if(sale_date IS NULL, 'invalid sale_date', NULL),
        if(customer_id IS NULL, 'invalid customer_id', NULL),
        if(country IS NULL, 'missing country', NULL)) AS errors
    FROM (
        SELECT row_id,
               (SELECT as_integer FROM field_readings WHERE field = r.sale_id) AS sale_id,
               (SELECT as_text FROM field_readings WHERE field = r.channel) AS channel,
               (SELECT as_flag FROM field_readings WHERE field = r.discounted) AS is_discounted,
               (SELECT as_amount FROM field_readings WHERE field = r.total_amount) AS total_amount,
               (SELECT as_date FROM field_readings WHERE field = r.sale_date) AS sale_date,
               (SELECT as_integer FROM field_readings WHERE field = r.customer_id) AS customer_id,
               (SELECT as_title FROM field_readings WHERE field = r.country) AS country,
               source_file, loaded_at, batch_id
        FROM raw_sales r
    )
)
