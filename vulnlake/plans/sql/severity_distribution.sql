SELECT v.severity_name, CAST(v.severity_rank AS INTEGER) AS severity_rank, CAST(count(*) AS BIGINT) AS vuln_count
FROM fact f JOIN dim_severity v ON f.severity_key = v.severity_key
WHERE v.severity_name IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'NONE')
GROUP BY ALL ORDER BY severity_rank DESC
