SELECT sale_id, total_amount, count(item_id) AS line_count, coalesce(sum(item_total), 0) AS line_total,
       total_amount - line_total AS amount_diff,
       CASE WHEN total_amount IS NULL THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
            WHEN abs(amount_diff) <= 0.01 THEN 'reconciled' ELSE 'mismatch' END AS status
FROM (
    SELECT * FROM stg_sales WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, row_id DESC) = 1
)
FULL JOIN (
    SELECT * FROM stg_salesitems WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY sale_id, item_id ORDER BY loaded_at DESC, row_id DESC) = 1
) USING (sale_id)
GROUP BY sale_id, total_amount
