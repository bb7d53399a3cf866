SELECT cve_id, version, vector, base_score, base_severity, exploitability_score, impact_score,
    source_file, ingested_at, position
FROM norm_cvss
