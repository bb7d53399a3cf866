-- Shared definitions for the DuckDB reference queries. Each query file is
-- appended after this WITH list and may use any of these relations.
WITH
el AS (
    SELECT DISTINCT ON (source_file, landed_at, position)
        source_file, landed_at AS ingested_at, position, cve
    FROM cve_records
    WHERE cve IS NOT NULL AND cve.id IS NOT NULL AND cve.id <> ''
),
el_any AS (
    SELECT source_file, landed_at AS ingested_at, position, cve
    FROM cve_records
    WHERE cve IS NOT NULL AND cve.id IS NOT NULL AND cve.id <> ''
),
cve_cand AS (
    SELECT
        cve.id AS cve_id,
        cve.published AS published_text,
        cve.lastModified AS last_modified_text,
        TRY_CAST(regexp_replace(cve.published, 'Z$', '') AS TIMESTAMP) AS published,
        TRY_CAST(regexp_replace(cve.lastModified, 'Z$', '') AS TIMESTAMP) AS last_modified,
        CASE WHEN len(list_filter(cve.descriptions, lambda x: x.lang = 'en')) > 0
             THEN list_filter(cve.descriptions, lambda x: x.lang = 'en')[1].value
             ELSE cve.descriptions[1].value END AS description,
        source_file, ingested_at, position, cve
    FROM el
),
norm_cve AS (
    SELECT cve_id, published, last_modified, description, source_file, ingested_at, position, cve
    FROM cve_cand
    WHERE NOT ((published_text IS NOT NULL AND published IS NULL)
            OR (last_modified_text IS NOT NULL AND last_modified IS NULL))
),
kept_rank AS (
    SELECT *, row_number() OVER (
        PARTITION BY cve_id
        ORDER BY ingested_at DESC, source_file DESC, last_modified DESC NULLS LAST, position DESC) AS rn
    FROM norm_cve
),
kept AS (SELECT * EXCLUDE (rn) FROM kept_rank WHERE rn = 1),
bronze_cve AS (
    SELECT cve_id, published, last_modified, description, source_file, ingested_at FROM kept
),
cvss_el AS (
    SELECT cve.id AS cve_id, source_file, ingested_at, position,
        CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1]
             WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1] END AS e,
        coalesce(len(cve.metrics.cvssMetricV31) > 0 OR len(cve.metrics.cvssMetricV30) > 0, false) AS has_e
    FROM el
),
norm_cvss AS (
    SELECT cve_id, e.cvssData.version AS version, e.cvssData.vectorString AS vector,
        e.cvssData.baseScore AS base_score, e.cvssData.baseSeverity AS base_severity,
        e.exploitabilityScore AS exploitability_score, e.impactScore AS impact_score,
        source_file, ingested_at, position
    FROM cvss_el WHERE has_e
),
newest AS (
    SELECT source_file, max(landed_at) AS landed_at FROM cve_records GROUP BY source_file
),
bronze_cvss_rows AS (
    SELECT c.* FROM norm_cvss c JOIN newest n
      ON c.source_file = n.source_file AND c.ingested_at = n.landed_at
),
bronze_cvss AS (
    SELECT cve_id, version, vector, base_score, base_severity, exploitability_score, impact_score, source_file
    FROM bronze_cvss_rows
),
norm_ref AS (
    SELECT cve_id, ref.url AS url, coalesce(array_to_string(ref.tags, ','), '') AS tags,
        source_file, ingested_at, position, CAST(ref_index AS INTEGER) AS ref_index
    FROM (
        SELECT cve.id AS cve_id, source_file, ingested_at, position,
            unnest(cve."references") AS ref, unnest(range(len(cve."references"))) AS ref_index
        FROM el
    )
),
bronze_refs AS (
    SELECT r.cve_id, r.url, r.tags, r.source_file FROM norm_ref r JOIN newest n
      ON r.source_file = n.source_file AND r.ingested_at = n.landed_at
),
summary_rows AS (
    SELECT c.cve_id, c.published AS published_at, c.last_modified AS last_modified_at, c.description,
        s.version AS cvss_version, s.vector AS cvss_vector, s.base_severity,
        CAST(s.base_score AS DECIMAL(3,1)) AS base_score,
        CAST(s.exploitability_score AS DECIMAL(4,1)) AS exploitability_score,
        CAST(s.impact_score AS DECIMAL(4,1)) AS impact_score,
        regexp_extract(s.vector, 'AV:([A-Z])', 1) AS attack_vector,
        regexp_extract(s.vector, 'AC:([A-Z])', 1) AS attack_complexity,
        regexp_extract(s.vector, 'PR:([A-Z])', 1) AS privileges_required,
        regexp_extract(s.vector, 'UI:([A-Z])', 1) AS user_interaction,
        regexp_extract(s.vector, 'S:([A-Z])', 1) AS scope,
        regexp_extract(s.vector, 'C:([A-Z])', 1) AS confidentiality_impact,
        regexp_extract(s.vector, 'I:([A-Z])', 1) AS integrity_impact,
        regexp_extract(s.vector, 'A:([A-Z])', 1) AS availability_impact,
        CAST(CASE s.base_severity WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2
             WHEN 'LOW' THEN 1 ELSE 0 END AS SMALLINT) AS severity_rank,
        s.base_severity = 'CRITICAL' AS is_critical,
        TIMESTAMP '2024-10-05 00:00:00' AS silver_load_timestamp,
        s.source_file AS score_file, s.position AS score_position
    FROM bronze_cve c LEFT JOIN bronze_cvss_rows s ON c.cve_id = s.cve_id
),
summary AS (
    SELECT CAST(row_number() OVER (ORDER BY cve_id NULLS FIRST, cvss_version NULLS FIRST,
            cvss_vector NULLS FIRST, base_severity NULLS FIRST, base_score NULLS FIRST,
            exploitability_score NULLS FIRST, impact_score NULLS FIRST, score_file NULLS FIRST,
            score_position NULLS FIRST) AS BIGINT) AS vulnerability_sk, *
    FROM summary_rows
),
dim_severity AS (
    SELECT * FROM (VALUES
        (1, 'CRITICAL', 4, 9.0, 10.0),
        (2, 'HIGH', 3, 7.0, 8.9),
        (3, 'MEDIUM', 2, 4.0, 6.9),
        (4, 'LOW', 1, 0.1, 3.9),
        (5, 'NONE', 0, 0.0, 0.0)) t(severity_key, severity_name, severity_rank, min_score, max_score)
),
dim_cvss AS (
    SELECT CAST(row_number() OVER (ORDER BY coalesce(cvss_vector, ''), coalesce(cvss_version, ''),
            cvss_version NULLS FIRST, cvss_vector NULLS FIRST, attack_vector NULLS FIRST,
            attack_complexity NULLS FIRST, privileges_required NULLS FIRST, user_interaction NULLS FIRST,
            scope NULLS FIRST, base_severity NULLS FIRST, is_critical NULLS FIRST,
            confidentiality_impact NULLS FIRST, integrity_impact NULLS FIRST,
            availability_impact NULLS FIRST) AS BIGINT) AS cvss_characteristic_key, *
    FROM (SELECT DISTINCT cvss_version, cvss_vector, attack_vector, attack_complexity, privileges_required,
            user_interaction, scope, base_severity, is_critical, confidentiality_impact, integrity_impact,
            availability_impact FROM summary_rows)
),
fact AS (
    SELECT s.vulnerability_sk AS fact_vuln_score_key,
        m.dim_cve_key, d.cvss_characteristic_key, v.severity_key,
        s.base_score, s.exploitability_score, s.impact_score, s.cve_id, s.published_at
    FROM summary s
    LEFT JOIN (SELECT cve_id, min(vulnerability_sk) AS dim_cve_key FROM summary GROUP BY cve_id) m
        ON s.cve_id = m.cve_id
    LEFT JOIN dim_cvss d ON s.cvss_version = d.cvss_version AND s.cvss_vector = d.cvss_vector
        AND s.base_severity IS NOT DISTINCT FROM d.base_severity
    LEFT JOIN dim_severity v ON s.base_severity = v.severity_name
),
kept_score AS (
    SELECT *,
        CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1].cvssData.baseScore
             WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1].cvssData.baseScore END AS base_score,
        CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1].cvssData.baseSeverity
             WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1].cvssData.baseSeverity END AS base_severity
    FROM kept
),
cpe AS (
    SELECT DISTINCT cve_id, lower(split_part(m.criteria, ':', 4)) AS vendor, lower(split_part(m.criteria, ':', 5)) AS product
    FROM (
        SELECT cve_id, unnest(flatten(list_transform(flatten(list_transform(cve.configurations, lambda c: c.nodes)),
            lambda n: n.cpeMatch))) AS m
        FROM kept
    )
    WHERE m.vulnerable
),
owner_map AS (
    SELECT DISTINCT c.cve_id, o.owner_id, o.team, o.asset_tier, o.vendor, o.product
    FROM cpe c JOIN (
        SELECT owner_id, team, asset_tier, lower(trim(vendor)) AS vendor, lower(trim(product)) AS product
        FROM product_owners WHERE active
    ) o ON c.vendor = o.vendor AND c.product = o.product
),
file_windows AS (
    SELECT source_file,
        TRY_CAST(CASE WHEN regexp_full_match(rtrim(right(source_file, 15), '.json'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN rtrim(right(source_file, 15), '.json') END AS DATE) AS batch_date,
        TRY_CAST(CASE WHEN regexp_full_match(left(source_file, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN left(source_file, 10) END AS DATE) AS window_start,
        TRY_CAST(CASE WHEN strpos(source_file, '_to_') > 0
            AND regexp_full_match(substr(source_file, strpos(source_file, '_to_') + 4, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN substr(source_file, strpos(source_file, '_to_') + 4, 10) END AS DATE) AS window_end,
        count(DISTINCT landed_at) AS landings
    FROM cve_records GROUP BY source_file
),
copies AS (
    SELECT cve_id, last_modified, description, cve.vulnStatus AS vuln_status,
        CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1].cvssData.baseScore
             WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1].cvssData.baseScore END AS base_score,
        CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1].cvssData.baseSeverity
             WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1].cvssData.baseSeverity END AS base_severity,
        ingested_at, source_file, position
    FROM norm_cve WHERE last_modified IS NOT NULL
),
versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cve_id, last_modified
            ORDER BY ingested_at DESC, source_file DESC, position DESC) AS rn
        FROM copies) WHERE rn = 1
),
versions_lagged AS (
    SELECT *, lag(description) OVER w AS pd, lag(vuln_status) OVER w AS ps, lag(base_score) OVER w AS pb,
        lag(base_severity) OVER w AS pv, row_number() OVER w AS k
    FROM versions WINDOW w AS (PARTITION BY cve_id ORDER BY last_modified)
),
history AS (
    SELECT cve_id, last_modified AS valid_from,
        lead(last_modified) OVER (PARTITION BY cve_id ORDER BY last_modified) AS valid_to,
        description, vuln_status, base_score, base_severity,
        lead(last_modified) OVER (PARTITION BY cve_id ORDER BY last_modified) IS NULL AS is_current
    FROM versions_lagged
    WHERE k = 1 OR description IS DISTINCT FROM pd OR vuln_status IS DISTINCT FROM ps
        OR base_score IS DISTINCT FROM pb OR base_severity IS DISTINCT FROM pv
)
