, w AS (
    SELECT *, max(last_modified) OVER (PARTITION BY cve_id ORDER BY ingested_at, source_file, position
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
    FROM norm_cve
)
SELECT cve_id, source_file, ingested_at AS landed_at, position, last_modified, previous_max
FROM w WHERE last_modified IS NOT NULL AND last_modified < previous_max
