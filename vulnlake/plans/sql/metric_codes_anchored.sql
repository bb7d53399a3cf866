SELECT vector,
    regexp_extract(vector, '(?:^|/)AV:([A-Z])', 1) AS attack_vector,
    regexp_extract(vector, '(?:^|/)AC:([A-Z])', 1) AS attack_complexity,
    regexp_extract(vector, '(?:^|/)PR:([A-Z])', 1) AS privileges_required,
    regexp_extract(vector, '(?:^|/)UI:([A-Z])', 1) AS user_interaction,
    regexp_extract(vector, '(?:^|/)S:([A-Z])', 1) AS scope,
    regexp_extract(vector, '(?:^|/)C:([A-Z])', 1) AS confidentiality_impact,
    regexp_extract(vector, '(?:^|/)I:([A-Z])', 1) AS integrity_impact,
    regexp_extract(vector, '(?:^|/)A:([A-Z])', 1) AS availability_impact
FROM (SELECT DISTINCT vector FROM bronze_cvss WHERE vector IS NOT NULL)
