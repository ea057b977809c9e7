SELECT * FROM (
    SELECT 'stg_' || feed AS table_name, row_id, batch_id, if(is_valid, 'orphan', 'invalid') AS kind,
           if(NOT is_valid, validation_errors, concat_ws('; ',
               if(feed = 'sales' AND customer_id NOT IN (SELECT customer_id FROM dim_customer), 'unknown customer', NULL),
               if(feed = 'salesitems' AND sale_id NOT IN (SELECT sale_id FROM fact_order), 'unknown order', NULL),
               if(feed IN ('salesitems', 'stock') AND product_id NOT IN (SELECT product_id FROM dim_product),
                  'unknown product', NULL),
               if(feed = 'salesitems' AND channel IS NULL, 'missing channel', NULL))) AS reason
    FROM staged_rows
)
WHERE reason <> ''
