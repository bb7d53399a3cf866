SELECT k.cve_id, k.last_modified, k.source_file,
    (SELECT count(*) FROM bronze_cvss s WHERE s.cve_id = k.cve_id) AS score_rows,
    (SELECT count(*) FROM bronze_refs r WHERE r.cve_id = k.cve_id) AS reference_rows
FROM kept k WHERE k.cve.vulnStatus = 'Rejected'
