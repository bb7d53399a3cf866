, k AS (
    SELECT cve_id, published, base_score,
        cve_id IN (SELECT cve_id FROM exploited_catalog) AS in_catalog,
        coalesce(len(list_filter(cve."references", lambda r: coalesce(len(list_filter(r.tags,
            lambda t: lower(trim(t)) = 'exploit')) > 0, false))) > 0, false) AS exploit_reference
    FROM kept_score
)
SELECT cve_id, base_score, in_catalog, exploit_reference, published,
    CAST(DATE '2024-10-05' - CAST(published AS DATE) AS INTEGER) AS days_open
FROM k WHERE base_score >= 7.0 AND (in_catalog OR exploit_reference)
