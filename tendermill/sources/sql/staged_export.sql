-- Every row of the export in staging's columns.
WITH source_rows AS (SELECT {'layer': 'export'} AS context, * FROM raw_processes)
FROM $staged_rows
