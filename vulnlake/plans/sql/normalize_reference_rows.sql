SELECT cve_id, url, tags, source_file, ingested_at, position, ref_index FROM norm_ref
