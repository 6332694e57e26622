-- Each update once, trimmed and read.
WITH source_rows AS $feed_rows
SELECT context.*, * FROM $trimmed_rows
