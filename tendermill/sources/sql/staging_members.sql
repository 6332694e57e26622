-- The members of the three dimensions that staging uses.
WITH lookups AS $staging_lookups
SELECT 'unit' AS dimension, unit_code, unit_name AS member_name, NULL::VARCHAR AS exception_type,
    count(*) AS staging_rows
FROM lookups WHERE unit_code IS NOT NULL GROUP BY unit_code, unit_name
UNION ALL
SELECT 'modality', NULL, modality_name, exception_type, count(*)
FROM lookups GROUP BY modality_name, exception_type
UNION ALL
SELECT 'status', NULL, status_name, NULL, count(*) FROM lookups GROUP BY status_name
