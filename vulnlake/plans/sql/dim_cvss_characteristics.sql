SELECT *, is_critical AS is_critical_1, TIMESTAMPTZ '2024-10-05 00:00:00+00' AS gold_load_timestamp
FROM dim_cvss
