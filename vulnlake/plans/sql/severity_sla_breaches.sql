, b AS (
    SELECT m.cve_id, m.owner_id, m.team, upper(ks.base_severity) AS severity, m.asset_tier,
        CAST(CAST(ks.published AS DATE) + p.days_to_fix AS DATE) AS deadline
    FROM owner_map m JOIN kept_score ks ON m.cve_id = ks.cve_id
    JOIN (SELECT DISTINCT severity, asset_tier, days_to_fix FROM sla_policy) p
        ON p.severity = upper(ks.base_severity) AND p.asset_tier = m.asset_tier
    WHERE ks.base_severity IS NOT NULL AND ks.published IS NOT NULL
)
SELECT *, CAST(DATE '2024-10-05' - deadline AS INTEGER) AS days_over FROM b WHERE deadline < DATE '2024-10-05'
