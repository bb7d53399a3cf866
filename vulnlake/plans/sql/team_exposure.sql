SELECT team, severity, count(DISTINCT cve_id) AS advisories,
    count(DISTINCT CASE WHEN cve_id IN (SELECT cve_id FROM exploited_catalog) THEN cve_id END) AS exploited
FROM (
    SELECT m.team, m.cve_id, coalesce(upper(ks.base_severity), 'UNSCORED') AS severity
    FROM owner_map m JOIN kept_score ks ON m.cve_id = ks.cve_id
) GROUP BY ALL
