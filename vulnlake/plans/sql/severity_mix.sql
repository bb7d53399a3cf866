SELECT base_severity, count(*) AS count FROM bronze_cvss GROUP BY base_severity ORDER BY count DESC
