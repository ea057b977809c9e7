SELECT * FROM order_reconciliation ORDER BY abs(amount_diff) DESC NULLS LAST, row_id LIMIT 20
