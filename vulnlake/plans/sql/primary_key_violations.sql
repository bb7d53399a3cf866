SELECT source_file, ingested_at AS landed_at, cve_id, count(*) AS row_count
FROM norm_cve GROUP BY ALL HAVING count(*) > 1
