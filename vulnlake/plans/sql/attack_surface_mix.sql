, v AS (SELECT cve_id,
        CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1].cvssData.vectorString
             WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1].cvssData.vectorString END AS vector
    FROM kept),
m AS (
    SELECT cve_id, unnest(['AV', 'AC', 'PR', 'UI', 'S', 'C', 'I', 'A']) AS metric, vector FROM v WHERE vector IS NOT NULL
),
c AS (SELECT metric, regexp_extract(vector, '(?:^|/)' || metric || ':([A-Z])', 1) AS value FROM m),
labels AS (
    SELECT * FROM (VALUES
        ('AV', 'N', 'Network'), ('AV', 'A', 'Adjacent'), ('AV', 'L', 'Local'), ('AV', 'P', 'Physical'),
        ('AC', 'L', 'Low'), ('AC', 'H', 'High'),
        ('PR', 'N', 'None'), ('PR', 'L', 'Low'), ('PR', 'H', 'High'),
        ('UI', 'N', 'None'), ('UI', 'R', 'Required'),
        ('S', 'U', 'Unchanged'), ('S', 'C', 'Changed'),
        ('C', 'N', 'None'), ('C', 'L', 'Low'), ('C', 'H', 'High'),
        ('I', 'N', 'None'), ('I', 'L', 'Low'), ('I', 'H', 'High'),
        ('A', 'N', 'None'), ('A', 'L', 'Low'), ('A', 'H', 'High')) t(metric, value, meaning)
)
SELECT c.metric, c.value, coalesce(l.meaning, 'unknown') AS meaning, count(*) AS advisories
FROM c LEFT JOIN labels l ON c.metric = l.metric AND c.value = l.value
GROUP BY ALL
