WITH sizes AS (
    SELECT 'fact_order' AS fact, 'stg_sales' AS source,
           (SELECT count(*) FROM stg_sales WHERE is_valid) AS expected, (SELECT count(*) FROM fact_order) AS actual
    UNION ALL SELECT 'fact_sales', 'stg_salesitems',
           (SELECT count(*) FROM stg_salesitems WHERE is_valid), (SELECT count(*) FROM fact_sales)
), offenders AS (
    SELECT 'fact_order' AS fact, count(*) - count(COLUMNS('_key$')),
           count(if(COLUMNS(['total_amount', 'order_count']) < 0, 1, NULL)) FROM fact_order
    UNION ALL BY NAME
    SELECT 'fact_sales' AS fact, count(*) - count(COLUMNS('(date|customer|product|channel)_key$')),
           count(if(COLUMNS(['quantity', 'net_amount', 'gross_amount', 'cost_amount']) < 0, 1, NULL)) FROM fact_sales
    UNION ALL BY NAME
    SELECT 'fact_inventory' AS fact, count(*) - count(COLUMNS('_key$')),
           count(if(COLUMNS(['stock_quantity', 'stock_value_at_cost']) < 0, 1, NULL)) FROM fact_inventory
    UNION ALL BY NAME
    SELECT 'fact_customer_activity' AS fact, count(*) - count(COLUMNS('_key$')) FROM fact_customer_activity
)
SELECT 'dwh' AS layer_name, fact AS table_name,
       'row count ' || if(expected = actual, 'equals', 'differs from') || ' valid ' || source AS rule_name,
       abs(expected - actual) AS issue_count, 'expected=' || expected || ', actual=' || actual AS sample_values
FROM sizes
UNION ALL
SELECT 'dwh', fact, if(ends_with(checked, '_key'), 'FK null: ', 'negative measure: ') || checked, n, ''
FROM offenders UNPIVOT (n FOR checked IN (COLUMNS(* EXCLUDE (fact))))
UNION ALL
SELECT 'dwh', 'fact_sales', 'unmapped campaign_key allowed by design', count(*),
       coalesce(array_to_string(list(DISTINCT sale_id ORDER BY sale_id)[:5], ', '), '')
FROM fact_sales WHERE campaign_key IS NULL
