SELECT CAST(count(*) AS BIGINT) AS total_vulnerabilities,
    CAST(sum(CASE WHEN v.severity_name = 'CRITICAL' THEN 1 ELSE 0 END) AS BIGINT) AS critical_count,
    CAST(sum(CASE WHEN v.severity_name = 'HIGH' THEN 1 ELSE 0 END) AS BIGINT) AS high_count,
    CAST(round(avg(f.base_score), 2) AS DOUBLE) AS avg_base_score
FROM fact f JOIN dim_severity v ON f.severity_key = v.severity_key
