, d AS (SELECT DISTINCT ON (cve_id, score_date) cve_id, score_date, epss FROM exploit_scores WHERE epss IS NOT NULL),
l AS (
    SELECT *, lag(score_date) OVER w AS previous_date, lag(epss) OVER w AS previous_epss
    FROM d WINDOW w AS (PARTITION BY cve_id ORDER BY score_date)
)
SELECT cve_id, score_date, epss, previous_date, previous_epss FROM l
WHERE previous_date IS NOT NULL AND round(epss - previous_epss, 5) >= 0.1
