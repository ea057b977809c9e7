SELECT sale_id, h.channel, h.is_discounted, total_amount, h.sale_date, customer_id, country, h.batch_id,
       count(item_id) AS line_count, coalesce(sum(item_total), 0) AS line_total
FROM (
    SELECT * FROM stg_sales WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, row_id DESC) = 1
) h
LEFT JOIN (
    SELECT * FROM stg_salesitems WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC, row_id DESC) = 1
) USING (sale_id)
GROUP BY ALL
