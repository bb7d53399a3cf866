, landing AS (
    SELECT CAST(row_number() OVER (ORDER BY landed_at, source_file) AS INTEGER) AS load_seq, source_file, landed_at
    FROM (SELECT DISTINCT source_file, landed_at FROM cve_records)
),
batch AS (
    SELECT source_file, ingested_at AS landed_at, count(*) AS batch_cves FROM norm_cve GROUP BY ALL
)
SELECT l.load_seq, l.source_file, l.landed_at, CAST(coalesce(b.batch_cves, 0) AS BIGINT) AS batch_cves,
    (SELECT CAST(count(DISTINCT n.cve_id) AS BIGINT) FROM norm_cve n JOIN landing l2
        ON n.source_file = l2.source_file AND n.ingested_at = l2.landed_at WHERE l2.load_seq <= l.load_seq) AS total_cves
FROM landing l LEFT JOIN batch b ON l.source_file = b.source_file AND l.landed_at = b.landed_at
