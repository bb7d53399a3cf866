SELECT DISTINCT version FROM bronze_cvss ORDER BY version ASC NULLS LAST
