SELECT vulnerability_sk AS dim_cve_key, cve_id, published_at, last_modified_at, description,
    TIMESTAMPTZ '2024-10-05 00:00:00+00' AS gold_load_timestamp
FROM summary
