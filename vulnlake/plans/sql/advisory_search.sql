, texts AS (
    SELECT cve_id, description, list_transform(regexp_extract_all(description, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
    FROM bronze_cve WHERE description IS NOT NULL
),
totals AS (SELECT count(*) AS n, avg(len(words)) AS a FROM texts),
matched AS (
    SELECT cve_id, len(words) AS l, term, len(list_filter(words, lambda w: w = term)) AS f
    FROM texts, (SELECT unnest(['sql', 'injection', 'login', 'form']) AS term)
),
holding AS (SELECT term, count(*) AS d FROM matched WHERE f > 0 GROUP BY term),
ranked AS (
    SELECT cve_id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
    FROM matched JOIN holding USING (term), totals WHERE f > 0
    GROUP BY cve_id ORDER BY score DESC, cve_id LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, cve_id) AS INTEGER) AS rank, cve_id, score, description
FROM ranked JOIN texts USING (cve_id) ORDER BY rank
