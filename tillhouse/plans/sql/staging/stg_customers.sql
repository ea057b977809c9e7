SELECT * EXCLUDE (errors), errors = '' AS is_valid, errors AS validation_errors
FROM (
    SELECT *, concat_ws('; ',
        if(customer_id IS NULL, 'invalid customer_id', NULL),
        if(country IS NULL, 'missing country', NULL),
        if(signup_date IS NULL, 'invalid signup_date', NULL)) AS errors
    FROM (
        SELECT row_id,
               (SELECT as_integer FROM field_readings WHERE field = r.customer_id) AS customer_id,
               (SELECT as_title FROM field_readings WHERE field = r.country) AS country,
               (SELECT as_text FROM field_readings WHERE field = r.age_range) AS age_range,
               (SELECT as_date FROM field_readings WHERE field = r.signup_date) AS signup_date,
               source_file, loaded_at, batch_id
        FROM raw_customers r
    )
)
