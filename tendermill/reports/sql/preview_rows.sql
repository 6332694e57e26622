SELECT *, row_number() OVER (ORDER BY first_rows)::INT AS position
FROM (FROM raw_processes ORDER BY ALL LIMIT 5) AS first_rows
