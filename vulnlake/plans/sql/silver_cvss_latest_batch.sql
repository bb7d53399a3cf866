, dated AS (
    SELECT *, TRY_CAST(CASE WHEN regexp_full_match(rtrim(right(source_file, 15), '.json'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN rtrim(right(source_file, 15), '.json') END AS DATE) AS batch_date
    FROM bronze_cvss
)
SELECT cve_id, version, vector, base_score, base_severity, exploitability_score, impact_score,
    TIMESTAMP '2024-10-05 00:00:00' AS silver_load_timestamp
FROM dated WHERE batch_date = (SELECT max(batch_date) FROM dated)
