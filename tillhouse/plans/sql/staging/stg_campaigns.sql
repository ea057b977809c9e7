SELECT * EXCLUDE (errors, number), errors = '' AS is_valid, errors AS validation_errors
FROM (
    SELECT * REPLACE (
               if(discount_type = 'Percentage', discount_percent_value, NULL) AS discount_percent_value,
               if(discount_type = 'Fixed', try_cast(number AS DECIMAL(12, 2)), NULL) AS discount_amount_value),
           concat_ws('; ',
               if(campaign_id IS NULL, 'invalid campaign_id', NULL),
               if(campaign_name IS NULL, 'missing campaign_name', NULL),
               if(start_date IS NULL, 'invalid start_date', NULL),
               if(end_date IS NULL, 'invalid end_date', NULL),
               if(start_date > end_date, 'start_date > end_date', NULL),
               if(discount_type IN ('Percentage', 'Fixed'), NULL, 'invalid discount_type'),
               if(number IS NULL, 'invalid discount_value', NULL)) AS errors
    FROM (
        SELECT row_id,
               (SELECT as_integer FROM field_readings WHERE field = r.campaign_id) AS campaign_id,
               (SELECT as_text FROM field_readings WHERE field = r.campaign_name) AS campaign_name,
               (SELECT as_date FROM field_readings WHERE field = r.start_date) AS start_date,
               (SELECT as_date FROM field_readings WHERE field = r.end_date) AS end_date,
               (SELECT as_text FROM field_readings WHERE field = r.channel) AS channel,
               (SELECT as_title FROM field_readings WHERE field = r.discount_type) AS discount_type,
               (SELECT as_text FROM field_readings WHERE field = r.discount_value) AS discount_value_raw,
               (SELECT as_percent FROM field_readings WHERE field = r.discount_value) AS discount_percent_value,
               NULL AS discount_amount_value,
               (SELECT percent_number FROM field_readings WHERE field = r.discount_value) AS number,
               source_file, loaded_at, batch_id
        FROM raw_campaigns r
    )
)
