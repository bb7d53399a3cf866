SELECT 'dim_cve' AS table_name, DATE '2024-10-05' AS extract_date, count(*) AS row_count FROM summary_rows
UNION ALL SELECT 'dim_cvss_characteristics', DATE '2024-10-05', count(*) FROM dim_cvss
UNION ALL SELECT 'dim_severity', DATE '2024-10-05', count(*) FROM dim_severity
UNION ALL SELECT 'fact_vulnerability_scores', DATE '2024-10-05', count(*) FROM summary_rows
