SELECT status, severity, count(*) AS rules, sum(issue_count)::BIGINT AS issues
FROM dq_audit
GROUP BY ALL
