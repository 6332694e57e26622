SELECT
    dimension, unit_code, member_name, exception_type,
    row_number() OVER (PARTITION BY dimension ORDER BY unit_code, member_name, exception_type)
        AS member_key,
    staging_rows
FROM $staging_members
