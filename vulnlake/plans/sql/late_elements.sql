, x AS (
    SELECT n.source_file, n.ingested_at, n.position, n.cve_id, n.published,
        coalesce(n.published IS NOT NULL AND n.published < CAST(f.window_start AS TIMESTAMP), false) AS published_before_window,
        coalesce(n.ingested_at > CAST(f.window_end AS TIMESTAMP) + INTERVAL 2 DAY, false) AS landed_late
    FROM norm_cve n JOIN file_windows f ON n.source_file = f.source_file
)
SELECT * FROM x WHERE published_before_window OR landed_late
