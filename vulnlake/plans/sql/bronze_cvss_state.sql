SELECT * FROM bronze_cvss
