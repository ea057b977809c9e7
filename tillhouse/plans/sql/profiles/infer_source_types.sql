SELECT table_name, column_name,
       count(*) FILTER (kind = 'missing') AS missing_count, count(*) FILTER (kind = 'integer') AS integer_count,
       count(*) FILTER (kind = 'number') AS number_count, count(*) FILTER (kind = 'text') AS text_count,
       CASE WHEN text_count > 0 THEN 'text' WHEN number_count > 0 THEN 'number'
            WHEN integer_count > 0 THEN 'integer' ELSE 'empty' END AS inferred_type
FROM (
    SELECT table_name, column_name,
           CASE WHEN row_id IS NULL THEN NULL
                WHEN is_missing THEN 'missing'
                WHEN regexp_full_match(as_text, '[+-]?\d+') AND try_cast(as_text AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN regexp_full_match(as_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'number'
                ELSE 'text' END AS kind
    FROM source_values LEFT JOIN field_readings ON value = field
)
GROUP BY table_name, column_name
