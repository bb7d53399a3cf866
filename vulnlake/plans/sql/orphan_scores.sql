SELECT cve_id, source_file, count(*) AS orphan_rows FROM bronze_cvss
WHERE cve_id NOT IN (SELECT cve_id FROM bronze_cve) GROUP BY ALL
