SELECT
    table_name,
    column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END
        AS data_type,
    table_name LIKE 'dim%' OR column_name IN ('fact_id', 'process_code') AS required,
    CASE
        WHEN stored.data_type <> 'VARCHAR' OR column_name IN ('caratula', 'url') THEN NULL
        WHEN column_name IN ('moneda', 'hora_publicacion', 'currency') THEN 50
        WHEN column_name IN ('unidad_compra', 'tipo_excepcion', 'unit_name', 'exception_type')
            THEN 500
        ELSE 255
    END AS max_length,
    0::BIGINT AS row_count
FROM information_schema.columns AS stored
WHERE table_name IN (
    'staging_procurement', 'fact_procurement', 'dim_purchasing_unit', 'dim_modality',
    'dim_process_status'
)
