, f AS (
    SELECT DISTINCT window_start AS ws, window_end AS we FROM file_windows
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL
),
cov AS (SELECT DISTINCT CAST(unnest(generate_series(ws, we, INTERVAL 1 DAY)) AS DATE) AS d FROM f WHERE ws <= we),
alld AS (SELECT CAST(unnest(generate_series(min(ws), max(we), INTERVAL 1 DAY)) AS DATE) AS d FROM f),
un AS (SELECT d FROM alld WHERE d NOT IN (SELECT d FROM cov)),
g AS (SELECT d, d - CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS grp FROM un)
SELECT min(d) AS gap_start, max(d) AS gap_end, CAST(max(d) - min(d) + 1 AS INTEGER) AS gap_days FROM g GROUP BY grp
