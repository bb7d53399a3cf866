, d AS (
    SELECT file_name, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b FROM feed_documents
),
v AS (
    SELECT file_name, b, json_valid(b) AS parses,
        CASE WHEN json_valid(b) THEN coalesce(CASE WHEN json_type(b, '$.vulnerabilities') = 'ARRAY'
            THEN json_array_length(b, '$.vulnerabilities') END, 0) END AS element_count,
        CASE WHEN json_valid(b) THEN TRY_CAST(json_extract(b, '$.totalResults') AS BIGINT) END AS total_results
    FROM d
),
m AS (
    SELECT file_name, count(*) FILTER (WHERE json_extract_string(el, '$.cve.id') IS NULL
        OR json_extract_string(el, '$.cve.id') = '') AS missing
    FROM (
        SELECT file_name, json_extract(b, '$.vulnerabilities[' || idx || ']') AS el FROM (
            SELECT file_name, b, unnest(range(CAST(json_array_length(b, '$.vulnerabilities') AS BIGINT))) AS idx
            FROM v WHERE parses AND json_type(b, '$.vulnerabilities') = 'ARRAY'))
    GROUP BY file_name
)
SELECT v.file_name, v.parses, CAST(v.element_count AS BIGINT) AS element_count, v.total_results,
    CASE WHEN v.parses THEN coalesce(v.total_results > v.element_count, false) END AS truncated,
    CASE WHEN v.parses THEN CAST(coalesce(m.missing, 0) AS BIGINT) END AS missing_id_count
FROM v LEFT JOIN m ON v.file_name = m.file_name
