WITH names AS (
    SELECT lower(unnest($source_header)) AS column_name, unnest(range(1, 19))::INT AS position
), cells AS (
    FROM raw_processes UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT
        column_name, position, (SELECT count(*) FROM raw_processes) AS total_rows,
        count(value) AS non_null, count(DISTINCT value) AS distinct_values
    FROM names LEFT JOIN cells USING (column_name)
    GROUP BY column_name, position
)
SELECT
    column_name, position, 'string' AS data_type, total_rows, non_null,
    (round_even(10000 * (total_rows - non_null) / nullif(total_rows, 0), 0) / 100)::DECIMAL(5, 2)
        AS null_pct,
    distinct_values
FROM counts
