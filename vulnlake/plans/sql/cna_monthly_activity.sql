SELECT cve.sourceIdentifier AS source_identifier, CAST(date_trunc('month', published) AS DATE) AS month,
    count(*) AS advisories, count(*) FILTER (WHERE cve.vulnStatus = 'Rejected') AS rejected
FROM kept WHERE published IS NOT NULL GROUP BY ALL
