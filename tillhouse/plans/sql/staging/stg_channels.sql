SELECT *, channel IS NOT NULL AS is_valid, if(channel IS NULL, 'missing channel', '') AS validation_errors
FROM (
    SELECT row_id,
           (SELECT as_text FROM field_readings WHERE field = r.channel) AS channel,
           (SELECT as_text FROM field_readings WHERE field = r.description) AS description,
           source_file, loaded_at, batch_id
    FROM raw_channels r
)
