SELECT cve_id, published, last_modified, description, ingested_at AS silver_load_timestamp
FROM norm_cve
WHERE NOT coalesce(CAST(ingested_at AS DATE) = (SELECT max(CAST(ingested_at AS DATE)) FROM bronze_cve), false)
UNION ALL
SELECT cve_id, published, last_modified, description, TIMESTAMP '2024-10-05 00:00:00'
FROM bronze_cve
WHERE CAST(ingested_at AS DATE) = (SELECT max(CAST(ingested_at AS DATE)) FROM bronze_cve)
