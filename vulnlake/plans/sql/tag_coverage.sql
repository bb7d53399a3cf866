SELECT tags, count(*) AS record_count FROM bronze_refs GROUP BY tags ORDER BY record_count DESC, tags ASC LIMIT 50
