, e AS (
    SELECT source_file, landed_at, position, count(*) AS copies,
        bool_or(cve IS NULL OR cve.id IS NULL OR cve.id = '') AS missing,
        max(CASE WHEN NOT (cve IS NULL OR cve.id IS NULL OR cve.id = '') THEN cve.id END) AS id
    FROM cve_records GROUP BY ALL
),
r AS (
    SELECT source_file, landed_at, count(*) AS repeated_ids FROM (
        SELECT source_file, landed_at, id FROM e WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT e.source_file, e.landed_at, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS elements,
    CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, CAST(sum(CAST(missing AS INTEGER)) AS BIGINT) AS missing_id,
    CAST(coalesce(any_value(r.repeated_ids), 0) AS BIGINT) AS repeated_ids
FROM e LEFT JOIN r ON e.source_file = r.source_file AND e.landed_at = r.landed_at
GROUP BY e.source_file, e.landed_at
