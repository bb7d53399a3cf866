SELECT c.cve_id, c.published, c.last_modified, c.description, s.vector, s.version, s.base_severity,
    s.base_score, s.exploitability_score, s.impact_score
FROM bronze_cve c JOIN bronze_cvss s ON c.cve_id = s.cve_id
ORDER BY s.base_score DESC NULLS LAST, c.last_modified DESC NULLS LAST, c.cve_id ASC NULLS LAST,
    s.vector ASC NULLS LAST, s.version ASC NULLS LAST, s.base_severity ASC NULLS LAST,
    s.exploitability_score ASC NULLS LAST, s.impact_score ASC NULLS LAST
LIMIT 50
