, g AS (
    SELECT version, vector, base_score, base_severity, count(*) AS row_count
    FROM norm_cvss WHERE vector IS NOT NULL GROUP BY ALL
),
parts AS (
    SELECT vector, unnest(string_split(vector, '/')) AS part, unnest(range(len(string_split(vector, '/')))) AS pos
    FROM (SELECT DISTINCT vector FROM g)
),
kv AS (
    SELECT vector, split_part(part, ':', 1) AS metric, substr(part, strpos(part, ':') + 1) AS value, pos
    FROM parts WHERE strpos(part, ':') > 0
),
firsts AS (SELECT vector, metric, arg_min(value, pos) AS value FROM kv GROUP BY ALL),
comp AS (
    SELECT vector,
        max(CASE WHEN metric = 'AV' THEN value END) AS av, max(CASE WHEN metric = 'AC' THEN value END) AS ac,
        max(CASE WHEN metric = 'PR' THEN value END) AS pr, max(CASE WHEN metric = 'UI' THEN value END) AS ui,
        max(CASE WHEN metric = 'S' THEN value END) AS s, max(CASE WHEN metric = 'C' THEN value END) AS c,
        max(CASE WHEN metric = 'I' THEN value END) AS i, max(CASE WHEN metric = 'A' THEN value END) AS a
    FROM firsts GROUP BY vector
),
w AS (
    SELECT vector, s,
        CASE av WHEN 'N' THEN 0.85::DOUBLE WHEN 'A' THEN 0.62::DOUBLE WHEN 'L' THEN 0.55::DOUBLE WHEN 'P' THEN 0.2::DOUBLE END AS wav,
        CASE ac WHEN 'L' THEN 0.77::DOUBLE WHEN 'H' THEN 0.44::DOUBLE END AS wac,
        CASE WHEN s = 'C' THEN (CASE pr WHEN 'N' THEN 0.85::DOUBLE WHEN 'L' THEN 0.68::DOUBLE WHEN 'H' THEN 0.5::DOUBLE END)
             ELSE (CASE pr WHEN 'N' THEN 0.85::DOUBLE WHEN 'L' THEN 0.62::DOUBLE WHEN 'H' THEN 0.27::DOUBLE END) END AS wpr,
        CASE ui WHEN 'N' THEN 0.85::DOUBLE WHEN 'R' THEN 0.62::DOUBLE END AS wui,
        CASE c WHEN 'H' THEN 0.56::DOUBLE WHEN 'L' THEN 0.22::DOUBLE WHEN 'N' THEN 0.0::DOUBLE END AS wc,
        CASE i WHEN 'H' THEN 0.56::DOUBLE WHEN 'L' THEN 0.22::DOUBLE WHEN 'N' THEN 0.0::DOUBLE END AS wi,
        CASE a WHEN 'H' THEN 0.56::DOUBLE WHEN 'L' THEN 0.22::DOUBLE WHEN 'N' THEN 0.0::DOUBLE END AS wa
    FROM comp
),
x AS (
    SELECT *, 1.0::DOUBLE - (1.0::DOUBLE - wc) * (1.0::DOUBLE - wi) * (1.0::DOUBLE - wa) AS iss,
        8.22::DOUBLE * wav * wac * wpr * wui AS expl
    FROM w
),
y AS (
    SELECT *, CASE WHEN s = 'C' THEN 7.52::DOUBLE * (iss - 0.029::DOUBLE) - 3.25::DOUBLE * pow(iss - 0.02::DOUBLE, 15.0::DOUBLE)
        ELSE 6.42::DOUBLE * iss END AS impact
    FROM x
),
z AS (
    SELECT *, least(CASE WHEN s = 'C' THEN 1.08::DOUBLE * (impact + expl) ELSE impact + expl END, 10.0::DOUBLE) AS raw
    FROM y
),
scores AS (
    SELECT vector,
        CASE WHEN s IN ('U', 'C') AND wav IS NOT NULL AND wac IS NOT NULL AND wpr IS NOT NULL AND wui IS NOT NULL
                  AND wc IS NOT NULL AND wi IS NOT NULL AND wa IS NOT NULL
             THEN CASE WHEN impact <= 0 THEN 0.0::DOUBLE
                       WHEN CAST(round(raw * 100000.0::DOUBLE) AS BIGINT) % 10000 = 0
                            THEN CAST(round(raw * 100000.0::DOUBLE) AS BIGINT) / 100000.0::DOUBLE
                       ELSE (floor(CAST(round(raw * 100000.0::DOUBLE) AS BIGINT) / 10000.0::DOUBLE) + 1.0::DOUBLE) / 10.0::DOUBLE END
        END AS expected_score
    FROM z
),
e AS (
    SELECT g.*, s.expected_score,
        CASE WHEN s.expected_score IS NULL THEN NULL WHEN s.expected_score = 0 THEN 'NONE'
             WHEN s.expected_score < 4.0 THEN 'LOW' WHEN s.expected_score < 7.0 THEN 'MEDIUM'
             WHEN s.expected_score < 9.0 THEN 'HIGH' ELSE 'CRITICAL' END AS expected_severity
    FROM g LEFT JOIN scores s ON g.vector = s.vector
)
SELECT version, vector, base_score, base_severity, expected_score, expected_severity, row_count FROM e
WHERE coalesce(base_score <> expected_score, true) OR coalesce(base_severity <> expected_severity, true)
