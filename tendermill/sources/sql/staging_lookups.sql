-- Staging with the dimension values that each row looks up.
SELECT
    *,
    codigo_unidad_compra AS unit_code,
    coalesce(unidad_compra, 'No especificado') AS own_unit_name,
    max(coalesce(unidad_compra, 'No especificado'))
        OVER (PARTITION BY codigo_unidad_compra) AS unit_name,
    coalesce(nullif(modalidad, ''), 'No especificado') AS modality_name,
    coalesce(nullif(tipo_excepcion, ''), 'No especificado') AS exception_type,
    coalesce(estado_proceso, 'Desconocido') AS status_name
FROM staging_procurement
