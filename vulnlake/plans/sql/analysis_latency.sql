SELECT cve_id, min(ingested_at) AS first_seen,
    min(ingested_at) FILTER (WHERE cve.vulnStatus IN ('Analyzed', 'Modified')) AS first_analyzed,
    CAST(date_diff('microsecond', min(ingested_at),
        min(ingested_at) FILTER (WHERE cve.vulnStatus IN ('Analyzed', 'Modified'))) AS DOUBLE) / 3600000000.0 AS hours_to_analysis
FROM norm_cve GROUP BY cve_id
