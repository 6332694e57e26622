WITH records AS (
    (
        WITH archive AS (FROM export_csv)
        SELECT 'export' AS layer, $source_header AS required, * FROM $csv_records
    )
    UNION ALL
    (
        WITH archive AS (FROM processed_csv)
        SELECT 'processed', $source_header || ['YEAR', 'MONTH', 'QUARTER'], * FROM $csv_records
    )
), files AS (
    SELECT layer, file_id, required, names, count(*) - 1 AS data_records FROM records GROUP BY ALL
)
SELECT
    layer, file_id, len(names)::INT AS header_columns, data_records,
    coalesce(array_to_string(list_filter(required, lambda name: name NOT IN names), ', '), '')
        AS missing_columns,
    coalesce(array_to_string(list_filter(names, lambda name: name NOT IN required), ', '), '')
        AS extra_columns,
    missing_columns = '' AS is_valid
FROM files
