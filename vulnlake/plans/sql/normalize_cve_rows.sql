SELECT cve_id, published, last_modified, description, source_file, ingested_at, position FROM norm_cve
