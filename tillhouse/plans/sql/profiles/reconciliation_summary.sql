SELECT count(*) AS orders, count(*) FILTER (is_reconciled) AS reconciled, count(*) FILTER (NOT is_reconciled) AS unreconciled,
       avg(is_reconciled::INT) AS reconciliation_rate, coalesce(sum(abs(amount_diff)), 0) AS total_abs_diff
FROM order_reconciliation
