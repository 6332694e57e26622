WITH declared AS (
    SELECT
        table_name, column_name, data_type = 'VARCHAR' AS is_text, table_name LIKE 'dim%' AS in_dim
    FROM information_schema.columns
    WHERE table_name IN (
        'staging_procurement', 'fact_procurement', 'dim_purchasing_unit', 'dim_modality',
        'dim_process_status'
    )
), cells AS (
    FROM (
        SELECT 'staging_procurement' AS table_name, COLUMNS(*)::VARCHAR FROM staging_procurement
        UNION ALL BY NAME
        SELECT 'fact_procurement' AS table_name, COLUMNS(*)::VARCHAR FROM fact_procurement
        UNION ALL BY NAME
        SELECT 'dim_purchasing_unit' AS table_name, COLUMNS(*)::VARCHAR FROM dim_purchasing_unit
        UNION ALL BY NAME
        SELECT 'dim_modality' AS table_name, COLUMNS(*)::VARCHAR FROM dim_modality
        UNION ALL BY NAME
        SELECT 'dim_process_status' AS table_name, COLUMNS(*)::VARCHAR FROM dim_process_status
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
), known AS (
    SELECT DISTINCT column_name, value, true AS is_known FROM cells WHERE table_name LIKE 'dim%'
), counts AS (
    SELECT
        table_name, column_name,
        CASE WHEN in_dim OR column_name IN (
            'fact_id', 'process_code', 'codigo_proceso', 'codigo_unidad_compra'
        ) THEN count(cells.table_name) - count(value) END AS not_null,
        CASE WHEN in_dim AND column_name LIKE '%key'
            OR column_name IN ('fact_id', 'unit_code', 'status_name')
        THEN count(value) - count(DISTINCT value) END AS "unique",
        CASE WHEN NOT in_dim AND column_name LIKE '%key'
        THEN count(value) - count(is_known) END AS foreign_key,
        CASE WHEN is_text AND column_name NOT IN ('caratula', 'url')
        THEN count(*) FILTER (length(value) > CASE
            WHEN column_name IN ('moneda', 'hora_publicacion', 'currency') THEN 50
            WHEN column_name IN ('unidad_compra', 'tipo_excepcion', 'unit_name', 'exception_type')
                THEN 500
            ELSE 255
        END) END AS max_length
    FROM declared
    LEFT JOIN cells USING (table_name, column_name)
    LEFT JOIN known USING (column_name, value)
    GROUP BY table_name, column_name, in_dim, is_text
)
FROM counts UNPIVOT (violations FOR rule IN (not_null, "unique", foreign_key, max_length))
