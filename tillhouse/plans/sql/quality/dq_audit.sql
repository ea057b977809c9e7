SELECT row_number() OVER (ORDER BY layer_name, table_name, rule_name) AS issue_id, layer_name, table_name, rule_name,
       CASE WHEN issue_count = 0 THEN 'PASS' WHEN rule_name LIKE 'unmapped %' THEN 'INFO' ELSE 'WARN' END AS status,
       issue_count, sample_values, if(rule_name LIKE 'unmapped %', 'Info', 'Warning') AS severity
FROM audit_rules
