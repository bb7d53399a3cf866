, t AS (
    SELECT 'cve_records' AS table_name, max(landed_at) AS latest FROM cve_records
    UNION ALL SELECT 'feed_documents', max(modified_at) FROM feed_documents
    UNION ALL SELECT 'exploit_scores', CAST(max(score_date) AS TIMESTAMP) FROM exploit_scores
    UNION ALL SELECT 'exploited_catalog', CAST(max(date_added) AS TIMESTAMP) FROM exploited_catalog
)
SELECT table_name, latest,
    CAST(date_diff('microsecond', latest, TIMESTAMP '2024-10-05 00:00:00') AS DOUBLE) / 3600000000.0 AS age_hours
FROM t
