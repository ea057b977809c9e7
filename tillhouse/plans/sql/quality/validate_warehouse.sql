WITH checks AS (
    SELECT 'fact_order' AS check_name, count(*) AS expected, (SELECT count(*) FROM fact_order) AS actual
    FROM stg_sales WHERE is_valid
    UNION ALL SELECT 'fact_sales', count(*), (SELECT count(*) FROM fact_sales) FROM stg_salesitems WHERE is_valid
    UNION ALL SELECT 'fact_inventory', count(*), (SELECT count(*) FROM fact_inventory) FROM stg_stock WHERE is_valid
    UNION ALL SELECT 'required_keys', 0, sum(issue_count)::BIGINT FROM dq_audit WHERE rule_name LIKE 'FK null%'
    UNION ALL SELECT 'open_rules', 0, count(*) FROM dq_audit WHERE status IN ('WARN', 'FAIL')
)
SELECT *, actual - expected AS diff, if(diff = 0, 'PASS', 'FAIL') AS status
FROM (SELECT * FROM checks UNION ALL SELECT 'release', 0, count(*) FROM checks WHERE actual <> expected)
