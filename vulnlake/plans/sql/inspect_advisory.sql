SELECT DISTINCT ON (source_file, landed_at, position)
    source_file, landed_at, position,
    TRY_CAST(regexp_replace(cve.lastModified, 'Z$', '') AS TIMESTAMP) AS last_modified,
    cve.vulnStatus AS vuln_status,
    CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1].cvssData.baseScore
         WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1].cvssData.baseScore END AS base_score,
    CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1].cvssData.baseSeverity
         WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1].cvssData.baseSeverity END AS base_severity,
    CAST(coalesce(len(cve."references"), 0) AS INTEGER) AS reference_count
FROM cve_records WHERE cve.id = 'CVE-2021-90000'
