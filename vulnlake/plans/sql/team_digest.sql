, report AS (SELECT max(landed_at) AS until, max(landed_at) - INTERVAL 7 DAY AS since FROM cve_records),
states AS (
    SELECT is_new, n.cve_id, n.cve, row_number() OVER (
        PARTITION BY is_new, n.cve_id
        ORDER BY ingested_at DESC, source_file DESC, last_modified DESC NULLS LAST, position DESC) AS rn
    FROM norm_cve n JOIN (SELECT true AS is_new, until AS moment FROM report UNION ALL SELECT false, since FROM report)
        ON ingested_at <= moment
),
matches AS (
    SELECT is_new, cve_id,
        CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1].cvssData.baseScore
             WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1].cvssData.baseScore END AS score,
        unnest(flatten(list_transform(flatten(list_transform(cve.configurations, lambda c: c.nodes)), lambda n: n.cpeMatch))) AS m
    FROM states WHERE rn = 1
),
pairs AS (
    SELECT DISTINCT is_new, cve_id, owner_id, team, score
    FROM matches JOIN product_owners o ON lower(split_part(m.criteria, ':', 4)) = lower(trim(o.vendor))
        AND lower(split_part(m.criteria, ':', 5)) = lower(trim(o.product))
    WHERE m.vulnerable AND o.active
),
both_states AS (
    SELECT coalesce(a.team, b.team) AS team, cve_id, owner_id, a.is_new IS NOT NULL AS now, b.is_new IS NOT NULL AS before,
        b.score AS old_score, a.score AS new_score,
        cve_id IN (SELECT cve_id FROM exploited_catalog, report WHERE cve_id IS NOT NULL
            AND date_added > CAST(since AS DATE) AND date_added <= CAST(until AS DATE)) AS newly_exploited
    FROM (SELECT * FROM pairs WHERE is_new) a FULL JOIN (SELECT * FROM pairs WHERE NOT is_new) b USING (cve_id, owner_id)
),
changes AS (
    SELECT *, CASE WHEN NOT before THEN 'added' WHEN NOT now THEN 'removed'
        WHEN old_score IS DISTINCT FROM new_score THEN 'rescored' WHEN newly_exploited THEN 'exploited' END AS change
    FROM both_states
)
SELECT team, cve_id, owner_id, change, old_score, new_score, newly_exploited FROM changes WHERE change IS NOT NULL
