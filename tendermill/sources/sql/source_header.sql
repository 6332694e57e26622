-- The names that a source file must have, in order.
SELECT list(upper(column_name)) FROM (DESCRIBE raw_processes)
