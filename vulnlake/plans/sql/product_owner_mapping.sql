SELECT cve_id, owner_id, team, asset_tier, vendor, product FROM owner_map
