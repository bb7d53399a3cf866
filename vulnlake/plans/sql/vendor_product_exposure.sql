SELECT c.vendor, c.product, count(*) AS advisories,
    CAST(sum(CASE WHEN upper(ks.base_severity) = 'CRITICAL' THEN 1 ELSE 0 END) AS BIGINT) AS critical,
    CAST(sum(CASE WHEN upper(ks.base_severity) = 'HIGH' THEN 1 ELSE 0 END) AS BIGINT) AS high,
    max(ks.base_score) AS max_base_score
FROM cpe c JOIN kept_score ks ON c.cve_id = ks.cve_id GROUP BY c.vendor, c.product
