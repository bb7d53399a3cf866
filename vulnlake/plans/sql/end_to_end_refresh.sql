, dated_cvss AS (SELECT b.*, f.batch_date FROM bronze_cvss b JOIN file_windows f ON b.source_file = f.source_file),
dated_refs AS (SELECT b.*, f.batch_date FROM bronze_refs b JOIN file_windows f ON b.source_file = f.source_file)
SELECT 'bronze_cve' AS table_name, count(*) AS row_count FROM bronze_cve
UNION ALL SELECT 'bronze_cvss', count(*) FROM bronze_cvss
UNION ALL SELECT 'bronze_references', count(*) FROM bronze_refs
UNION ALL SELECT 'silver_cve', count(*) FROM bronze_cve
    WHERE CAST(ingested_at AS DATE) = (SELECT max(CAST(ingested_at AS DATE)) FROM bronze_cve)
UNION ALL SELECT 'silver_cvss', count(*) FROM dated_cvss WHERE batch_date = (SELECT max(batch_date) FROM dated_cvss)
UNION ALL SELECT 'silver_references', count(*) FROM dated_refs WHERE batch_date = (SELECT max(batch_date) FROM dated_refs)
UNION ALL SELECT 'vulnerability_summary', count(*) FROM summary_rows
UNION ALL SELECT 'dim_cve', count(*) FROM summary_rows
UNION ALL SELECT 'dim_cvss_characteristics', count(*) FROM dim_cvss
UNION ALL SELECT 'dim_severity', count(*) FROM dim_severity
UNION ALL SELECT 'fact_vulnerability_scores', count(*) FROM summary_rows
