, pieces AS (
    SELECT cve_id, rid, trim(unnest(string_split(tags, ','))) AS tag
    FROM (SELECT *, row_number() OVER () AS rid FROM bronze_refs)
)
SELECT tag, count(DISTINCT rid) AS reference_count, count(DISTINCT cve_id) AS advisory_count
FROM pieces WHERE tag <> '' GROUP BY tag
