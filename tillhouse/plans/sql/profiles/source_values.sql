-- One row per raw row and source field. The fields of an empty table appear once, with a null row_id.
SELECT table_name, column_name, row_id, value,
       row_id IS NOT NULL AND coalesce(value, '') IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
           'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS is_missing
FROM (
    SELECT 'customers' AS table_name, * FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN raw_customers r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file, loaded_at, batch_id))))
    UNION ALL SELECT 'products' AS table_name, * FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN raw_products r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file, loaded_at, batch_id))))
    UNION ALL SELECT 'sales' AS table_name, * FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN raw_sales r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file, loaded_at, batch_id))))
    UNION ALL SELECT 'salesitems' AS table_name, * FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN raw_salesitems r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file, loaded_at, batch_id))))
    UNION ALL SELECT 'stock' AS table_name, * FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN raw_stock r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file, loaded_at, batch_id))))
    UNION ALL SELECT 'campaigns' AS table_name, * FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN raw_campaigns r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file, loaded_at, batch_id))))
    UNION ALL SELECT 'channels' AS table_name, * FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN raw_channels r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file, loaded_at, batch_id))))
)
