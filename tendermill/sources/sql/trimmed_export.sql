-- The export, trimmed and read; context is the row as it was written.
WITH source_rows AS (SELECT written AS context, * FROM raw_processes AS written)
FROM $trimmed_rows
