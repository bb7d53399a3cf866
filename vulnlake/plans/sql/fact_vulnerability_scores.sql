SELECT fact_vuln_score_key, dim_cve_key, cvss_characteristic_key, CAST(severity_key AS INTEGER) AS severity_key,
    base_score, exploitability_score, impact_score,
    TIMESTAMPTZ '2024-10-05 00:00:00+00' AS gold_load_timestamp
FROM fact
