-- The rows of all four groups of audit rules.
SELECT * FROM dq_duplicate_keys
UNION ALL SELECT * FROM dq_staged_values
UNION ALL SELECT * FROM dq_relationships
UNION ALL SELECT * FROM dq_fact_rules
