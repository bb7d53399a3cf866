SELECT cve_id, count(*) AS row_count FROM summary_rows GROUP BY cve_id HAVING count(*) = 1
