SELECT c.cve_id, c.date_added, c.due_date,
    CASE WHEN c.due_date < DATE '2024-10-05' THEN 'overdue'
         WHEN c.due_date <= DATE '2024-10-05' + 7 THEN 'due_soon' ELSE 'open' END AS status,
    CAST(greatest(DATE '2024-10-05' - c.due_date, 0) AS INTEGER) AS days_overdue,
    c.cve_id IN (SELECT cve_id FROM bronze_cve) AS in_feed, c.known_ransomware_use
FROM exploited_catalog c
