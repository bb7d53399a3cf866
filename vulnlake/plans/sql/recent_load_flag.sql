SELECT source_file, ingested_at, position, cve_id,
    coalesce(CAST(ingested_at AS DATE) BETWEEN DATE '2024-10-05' - 7 AND DATE '2024-10-05', false) AS check_recent_load
FROM norm_cve
