SELECT batch_id, count(*) FILTER (is_valid) AS valid_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND sale_date < loaded_at::DATE) AS late_rows,
       sum(if(is_valid, item_total, 0)) AS valid_amount
FROM stg_salesitems
GROUP BY ALL
