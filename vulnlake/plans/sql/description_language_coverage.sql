SELECT coalesce(array_to_string(list_sort(list_distinct(list_filter(list_transform(cve.descriptions,
        lambda d: d.lang), lambda x: x IS NOT NULL))), ','), '') AS languages,
    description IS NOT NULL AS has_description, count(*) AS advisories
FROM kept GROUP BY ALL
