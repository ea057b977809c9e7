SELECT table_name, column_name, count(*) FILTER (is_missing) AS missing_count, missing_count / count(*) AS missing_rate,
       CASE WHEN missing_rate = 0 THEN 'Good' WHEN missing_rate < 0.05 THEN 'Acceptable'
            WHEN missing_rate <= 0.3 THEN 'Need Review' ELSE 'Serious' END AS severity
FROM source_values
GROUP BY table_name, column_name
