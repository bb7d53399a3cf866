SELECT cve_id, 'published' AS column_name FROM bronze_cve WHERE published IS NULL
UNION ALL
SELECT cve_id, 'last_modified' FROM bronze_cve WHERE last_modified IS NULL
