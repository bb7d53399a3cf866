, months AS (
    SELECT unnest(generate_series(date_trunc('month', first), last, INTERVAL 1 MONTH)) AS m
    FROM (SELECT CAST(min(landed_at) AS TIMESTAMP) AS first, CAST(max(landed_at) AS TIMESTAMP) AS last FROM cve_records)
),
held AS (
    SELECT m, source_file, max(landed_at) AS ingested_at
    FROM months JOIN cve_records ON landed_at < m + INTERVAL 1 MONTH GROUP BY m, source_file
),
known AS (SELECT cve_id, min(ingested_at) AS since FROM norm_cve GROUP BY cve_id),
scored AS (
    SELECT m, c.base_severity AS s, CAST(CAST(c.base_score AS DECIMAL(3,1)) * 10 AS BIGINT) AS tenths
    FROM held JOIN norm_cvss c USING (source_file, ingested_at) JOIN known USING (cve_id)
    WHERE since < m + INTERVAL 1 MONTH AND c.base_severity IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'NONE')
)
SELECT CAST(m AS DATE) AS month, count(s) AS total_vulnerabilities,
    CASE WHEN count(s) > 0 THEN count(*) FILTER (s = 'CRITICAL') END AS critical_count,
    CASE WHEN count(s) > 0 THEN count(*) FILTER (s = 'HIGH') END AS high_count,
    CASE WHEN count(s) > 0 THEN count(*) FILTER (s = 'MEDIUM') END AS medium_count,
    CASE WHEN count(s) > 0 THEN count(*) FILTER (s = 'LOW') END AS low_count,
    CASE WHEN count(s) > 0 THEN count(*) FILTER (s = 'NONE') END AS none_count,
    CASE WHEN count(tenths) > 0 THEN ((sum(tenths) * 20 + count(tenths)) // (2 * count(tenths))) / 100 END AS avg_base_score
FROM months LEFT JOIN scored USING (m) GROUP BY m
