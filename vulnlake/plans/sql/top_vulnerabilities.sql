SELECT d.cve_id, d.published_at, f.base_score, f.exploitability_score, f.impact_score, v.severity_name
FROM fact f JOIN summary d ON f.dim_cve_key = d.vulnerability_sk
JOIN dim_severity v ON f.severity_key = v.severity_key
ORDER BY f.base_score DESC NULLS LAST, f.impact_score DESC NULLS LAST, d.published_at DESC NULLS LAST,
    d.cve_id ASC NULLS LAST, f.exploitability_score ASC NULLS LAST, v.severity_name ASC NULLS LAST
LIMIT 20
