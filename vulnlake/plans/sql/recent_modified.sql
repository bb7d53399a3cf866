SELECT cve_id, last_modified FROM bronze_cve ORDER BY last_modified DESC NULLS LAST, cve_id ASC LIMIT 10
