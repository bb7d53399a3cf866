, dimc AS (SELECT cve_id, count(*) AS n FROM summary_rows GROUP BY cve_id),
  per_row AS (
    SELECT s.cve_id, greatest(1, (SELECT count(*) FROM dim_cvss d
        WHERE d.cvss_version = s.cvss_version AND d.cvss_vector = s.cvss_vector)) AS m
    FROM summary_rows s)
SELECT p.cve_id, CAST(count(*) AS BIGINT) AS summary_rows, CAST(sum(p.m) * any_value(d.n) AS BIGINT) AS reference_fact_rows
FROM per_row p JOIN dimc d ON p.cve_id = d.cve_id GROUP BY p.cve_id
