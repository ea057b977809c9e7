WITH checked AS (
    SELECT 'stg_' || child AS table_name, id_column || ' not found in stg_' || parent AS rule_name,
           row_id, NOT is_matched AS fires, id::VARCHAR AS sample
    FROM feed_links
    UNION ALL
    SELECT 'sales_vs_salesitems', 'total_amount differs from sum item_total', row_id, abs(gap) > 0.01,
           sale_id || ' diff=' || gap
    FROM (SELECT 1) LEFT JOIN (SELECT *, coalesce(total_amount, 0) - sum_item_total AS gap FROM order_reconciliation) ON true
), per_sample AS (
    SELECT table_name, rule_name, if(fires, sample, NULL) AS quoted, count(*) FILTER (fires) AS n, min(row_id) AS first_row
    FROM checked GROUP BY ALL
)
SELECT 'staging' AS layer_name, table_name, rule_name, sum(n)::BIGINT AS issue_count,
       coalesce(array_to_string((list(quoted ORDER BY first_row) FILTER (quoted IS NOT NULL))[:5], ', '), '') AS sample_values
FROM per_sample
GROUP BY table_name, rule_name
