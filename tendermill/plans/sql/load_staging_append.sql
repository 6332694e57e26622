FROM staging_procurement UNION ALL FROM $loaded_rows
