SELECT cve_id, url, count(*) AS occurrences FROM (
    SELECT cve_id, unnest(list_transform(cve."references", lambda r: r.url)) AS url FROM kept)
GROUP BY ALL HAVING count(*) > 1
