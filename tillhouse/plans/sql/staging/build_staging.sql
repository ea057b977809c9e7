SELECT 'stg_' || feed AS table_name, validation_errors, is_valid, count(*) AS row_count
FROM staged_rows
GROUP BY ALL
