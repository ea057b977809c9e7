SELECT 7::BIGINT AS table_count,
       (SELECT count(*) FROM raw_sales) AS sales_orders,
       (SELECT count(*) FROM raw_salesitems) AS sales_lines,
       (SELECT count(*) FROM raw_products) AS products,
       (SELECT count(*) FROM raw_customers) AS customers,
       (SELECT avg(is_reconciled::INT) FROM order_reconciliation) AS reconciliation_rate,
       (SELECT sum(duplicate_count)::BIGINT FROM key_profile) AS duplicate_key_rows,
       (SELECT count(*) FROM relationship_profile WHERE unmatched_rows > 0) AS relationship_issues,
       (SELECT sum(invalid_count)::BIGINT FROM invalid_value_profile) AS invalid_total
