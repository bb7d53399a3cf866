SELECT cve_id, cvss_version, cvss_vector, count(*) AS row_count FROM summary_rows
WHERE cve_id IS NOT NULL AND cvss_version IS NOT NULL AND cvss_vector IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
