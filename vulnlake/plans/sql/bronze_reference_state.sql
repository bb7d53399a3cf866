SELECT * FROM bronze_refs
