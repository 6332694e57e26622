-- Each update once, in staging's columns.
WITH source_rows AS $feed_rows
FROM $staged_rows
