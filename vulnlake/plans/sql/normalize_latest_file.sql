, lf AS (SELECT landed_at, source_file FROM cve_records ORDER BY landed_at DESC, source_file DESC LIMIT 1),
r AS (
    SELECT n.*, row_number() OVER (PARTITION BY cve_id ORDER BY last_modified DESC NULLS LAST, position DESC) AS rn
    FROM norm_cve n JOIN lf ON n.ingested_at = lf.landed_at AND n.source_file = lf.source_file
)
SELECT cve_id, published, last_modified, description, source_file, ingested_at FROM r WHERE rn = 1
