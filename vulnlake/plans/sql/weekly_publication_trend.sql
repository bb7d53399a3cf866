SELECT CAST(date_trunc('week', published) AS DATE) AS week,
    coalesce(upper(base_severity), 'UNSCORED') AS severity, count(*) AS advisories
FROM kept_score WHERE published IS NOT NULL GROUP BY ALL
