SELECT cve_id, vendor_project, product, date_added FROM exploited_catalog
WHERE cve_id NOT IN (SELECT cve_id FROM bronze_cve)
