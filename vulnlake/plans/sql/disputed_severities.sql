, entries AS (
    SELECT cve_id, unnest(cve.metrics.cvssMetricV31).cvssData AS d FROM kept
    UNION ALL SELECT cve_id, unnest(cve.metrics.cvssMetricV30).cvssData FROM kept
),
disputed AS (
    SELECT cve_id, min(d.baseScore) AS lowest, max(d.baseScore) AS highest
    FROM entries WHERE d.baseSeverity IS NOT NULL
    GROUP BY cve_id HAVING count(DISTINCT upper(d.baseSeverity)) > 1
)
SELECT cve_id, upper(base_severity) AS chosen_severity, base_score AS chosen_score, lowest AS lowest_score,
    highest AS highest_score,
    CASE WHEN highest IS NULL THEN false WHEN base_score IS NULL THEN true ELSE highest > base_score END AS understated
FROM disputed JOIN kept_score USING (cve_id)
