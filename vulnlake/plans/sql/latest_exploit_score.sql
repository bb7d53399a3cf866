SELECT cve_id, score_date, epss, percentile FROM (
    SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY score_date DESC) AS rn
    FROM exploit_scores WHERE epss IS NOT NULL) WHERE rn = 1
