SELECT CAST(row_number() OVER (ORDER BY cve_id NULLS FIRST, cvss_version NULLS FIRST, cvss_vector NULLS FIRST,
        base_severity NULLS FIRST, base_score NULLS FIRST) AS BIGINT) AS row_key,
    cve_id, cvss_version, cvss_vector, base_severity, base_score
FROM summary_rows
