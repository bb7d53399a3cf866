, v AS (
    SELECT cve.id AS cve_id,
        TRY_CAST(regexp_replace(cve.published, 'Z$', '') AS TIMESTAMP) AS published,
        TRY_CAST(regexp_replace(cve.lastModified, 'Z$', '') AS TIMESTAMP) AS last_modified,
        source_file, landed_at, position
    FROM cve_records WHERE cve IS NOT NULL AND cve.id IS NOT NULL AND cve.id <> ''
),
l AS (
    SELECT *, row_number() OVER (PARTITION BY cve_id
        ORDER BY last_modified DESC NULLS LAST, landed_at DESC, source_file DESC, position DESC) AS rn
    FROM v
)
SELECT '2024-09-28_to_2024-10-05.json' AS batch_name, cve_id, published, last_modified, source_file
FROM l WHERE rn = 1 AND published BETWEEN TIMESTAMP '2024-09-28 00:00:00' AND TIMESTAMP '2024-10-05 00:00:00'
