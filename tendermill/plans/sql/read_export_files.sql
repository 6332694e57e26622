WITH archive AS (FROM export_csv)
SELECT context.file_id AS file_id, * EXCLUDE (context)
FROM $csv_rows
WHERE context.has_source_columns AND NOT context.malformed
