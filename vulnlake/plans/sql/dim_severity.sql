SELECT CAST(severity_key AS INTEGER) AS severity_key, severity_name, CAST(severity_rank AS INTEGER) AS severity_rank,
    CAST(min_score AS DECIMAL(3,1)) AS min_score, CAST(max_score AS DECIMAL(3,1)) AS max_score
FROM dim_severity
