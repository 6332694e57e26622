SELECT
    unnest(range(1, 19))::INT AS position,
    lower(unnest($source_header)) AS column_name,
    count(*) AS total_rows,
    18 AS total_columns
FROM raw_processes
