WITH export AS $staged_export, staging AS (FROM export WHERE about.kept AND about.fits)
SELECT 'cleaned' AS output_name, count(*) AS row_count FROM export WHERE about.kept
UNION ALL SELECT 'rejected', count(*) FROM export WHERE NOT about.kept
UNION ALL SELECT 'staging', count(*) FROM staging
UNION ALL SELECT 'units', count(DISTINCT codigo_unidad_compra) FROM staging
UNION ALL SELECT 'modalities', count(DISTINCT (
    coalesce(modalidad, 'No especificado'), coalesce(tipo_excepcion, 'No especificado')
)) FROM staging
UNION ALL SELECT 'statuses', count(DISTINCT coalesce(estado_proceso, 'Desconocido')) FROM staging
UNION ALL SELECT 'fact', count(*) FROM staging
WHERE codigo_proceso IS NOT NULL AND codigo_unidad_compra IS NOT NULL
