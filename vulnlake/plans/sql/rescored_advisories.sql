, h AS (
    SELECT *, lag(base_score) OVER w AS old_score, lag(base_severity) OVER w AS old_severity
    FROM history WINDOW w AS (PARTITION BY cve_id ORDER BY valid_from)
)
SELECT cve_id, valid_from AS changed_at, old_score, base_score AS new_score, old_severity, base_severity AS new_severity
FROM h WHERE old_score IS NOT NULL AND base_score IS NOT NULL AND old_score <> base_score
