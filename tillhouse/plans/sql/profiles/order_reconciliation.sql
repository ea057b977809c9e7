SELECT *, total_amount - sum_item_total AS amount_diff, coalesce(abs(amount_diff) <= 0.01, false) AS is_reconciled
FROM (
    SELECT row_id, sale_id, total_amount,
           (SELECT coalesce(sum(item_total), 0) FROM stg_salesitems l WHERE l.sale_id = h.sale_id) AS sum_item_total
    FROM stg_sales h
)
