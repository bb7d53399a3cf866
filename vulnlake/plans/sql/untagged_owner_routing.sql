, tagged AS (
    SELECT DISTINCT cve_id FROM (
        SELECT cve_id, unnest(flatten(list_transform(flatten(list_transform(cve.configurations, lambda c: c.nodes)),
            lambda n: n.cpeMatch))) AS m
        FROM kept) WHERE m.vulnerable
),
names AS (
    SELECT owner_id, team, ' ' || trim(v) || ' ' || trim(p) || ' ' AS name
    FROM (SELECT owner_id, team, lower(regexp_replace(vendor, '[^\p{L}\p{Nd}]+', ' ', 'g')) AS v,
        lower(regexp_replace(product, '[^\p{L}\p{Nd}]+', ' ', 'g')) AS p FROM product_owners WHERE active)
    WHERE trim(v) <> '' AND trim(p) <> ''
),
found AS (
    SELECT b.cve_id, owner_id, team, true AS said, false AS listed
    FROM bronze_cve b JOIN names ON contains(' ' || lower(regexp_replace(description, '[^\p{L}\p{Nd}]+', ' ', 'g')) || ' ', name)
    WHERE b.cve_id NOT IN (SELECT cve_id FROM tagged)
    UNION ALL
    SELECT cve_id, owner_id, team, false, true
    FROM exploited_catalog e JOIN names ON name = ' ' || trim(lower(regexp_replace(
        coalesce(e.vendor_project, '') || ' ' || coalesce(e.product, ''), '[^\p{L}\p{Nd}]+', ' ', 'g'))) || ' '
    WHERE cve_id NOT IN (SELECT cve_id FROM tagged)
)
SELECT cve_id, owner_id, min(team) AS team, bool_or(said) AS in_description, bool_or(listed) AS in_catalogue,
    (SELECT min(due_date) FROM exploited_catalog e WHERE e.cve_id = found.cve_id) AS due_date
FROM found GROUP BY cve_id, owner_id
