WITH null_counts AS (
    SELECT 'customers' AS feed, count(*) - count(COLUMNS(* EXCLUDE (row_id, validation_errors))) FROM stg_customers
    UNION ALL BY NAME
    SELECT 'products' AS feed, count(*) - count(COLUMNS(* EXCLUDE (row_id, validation_errors))) FROM stg_products
    UNION ALL BY NAME
    SELECT 'sales' AS feed, count(*) - count(COLUMNS(* EXCLUDE (row_id, validation_errors))) FROM stg_sales
    UNION ALL BY NAME
    SELECT 'salesitems' AS feed, count(*) - count(COLUMNS(* EXCLUDE (row_id, validation_errors))) FROM stg_salesitems
    UNION ALL BY NAME
    SELECT 'stock' AS feed, count(*) - count(COLUMNS(* EXCLUDE (row_id, validation_errors))) FROM stg_stock
    UNION ALL BY NAME
    SELECT 'campaigns' AS feed,
           count(*) - count(COLUMNS(* EXCLUDE (row_id, validation_errors, discount_percent_value, discount_amount_value)))
    FROM stg_campaigns
    UNION ALL BY NAME
    SELECT 'channels' AS feed, count(*) - count(COLUMNS(* EXCLUDE (row_id, validation_errors, description)))
    FROM stg_channels
), errors AS (
    SELECT feed AS table_name, validation_errors, count(*) AS n, min(row_id) AS first_row
    FROM staged_rows WHERE NOT is_valid GROUP BY ALL
)
SELECT 'staging' AS layer_name, 'stg_' || feed AS table_name, 'missing value: ' || staged_column AS rule_name,
       n AS issue_count, '' AS sample_values
FROM null_counts UNPIVOT (n FOR staged_column IN (COLUMNS(* EXCLUDE (feed))))
UNION ALL
SELECT 'staging', 'stg_' || table_name, 'invalid rows', coalesce(sum(n), 0)::BIGINT,
       coalesce(array_to_string(list(validation_errors ORDER BY first_row)[:5], ', '), '')
FROM source_overview LEFT JOIN errors USING (table_name)
GROUP BY table_name
